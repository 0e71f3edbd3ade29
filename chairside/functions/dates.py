"""Date and time parsing, and calendar attributes that are independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.functions.text import ColumnOrName, as_column

# Spanish month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)

_SLASH_DATE_PATTERN = r"\A *\d\d?/\d\d?/(?!0000)\d{4} *\z"
_ISO_DATE_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d *\z"
_TIME_OF_DAY_PATTERN = r"\A *(?:[01]?\d|2[0-3]):[0-5]\d *\z"


def parse_day(text: ColumnOrName, day_first: bool = True) -> Column:
    """Parse a d/m/yyyy date, or m/d/yyyy if `day_first` is False. Invalid dates return null.

    Reordering the fields and casting takes about a third less time than parsing with a date pattern.
    """
    trimmed = F.trim(text)
    first = F.substring_index(trimmed, "/", 1)
    second = F.substring_index(F.substring_index(trimmed, "/", 2), "/", -1)
    day, month = (first, second) if day_first else (second, first)
    iso = F.concat_ws("-", F.substring_index(trimmed, "/", -1), month, day)
    return F.when(as_column(text).rlike(_SLASH_DATE_PATTERN), iso.try_cast("date"))


def parse_agenda_day(text: ColumnOrName) -> Column:
    """Parse an appointment date. The source mixes yyyy-mm-dd and d/m/yyyy formats."""
    text = as_column(text)
    return F.when(text.contains("/"), parse_day(text)).when(
        text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")
    )


def parse_minute_of_day(text: ColumnOrName) -> Column:
    """Parse h:mm or hh:mm as minutes since midnight."""
    hours = F.substring_index(text, ":", 1).try_cast("int")
    minutes = F.substring_index(text, ":", -1).try_cast("int")
    return F.when(as_column(text).rlike(_TIME_OF_DAY_PATTERN), hours * 60 + minutes)


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(as_column(date_col).cast("date"), "month")


def four_month_period(date_col: ColumnOrName) -> Column:
    """Return 1 for January to April, 2 for May to August and 3 for September to December."""
    return F.ceil(F.month(date_col) / 4).cast("int")


def month_name(date_col: ColumnOrName) -> Column:
    """Return the Spanish month name."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(date_col))


def weekday_name(date_col: ColumnOrName) -> Column:
    """Return the Spanish weekday name."""
    return F.element_at(F.lit(list(WEEKDAY_NAMES)), F.weekday(date_col) + 1)
