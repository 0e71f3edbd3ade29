"""DuckDB SQL equivalents of the Spark column expressions.

Each package's `sql` module uses them to build simple reference implementations of its queries. Tests run
the reference SQL in DuckDB and compare the results; no Spark job uses it.
"""

from chairside.functions.dates import MONTH_NAMES, WEEKDAY_NAMES


def trimmed(text: str) -> str:
    return f"trim({text}, ' ')"


def normalize_text(text: str) -> str:
    return f"lower({trimmed(text)})"


def is_not_blank(text: str) -> str:
    return f"{trimmed(text)} <> ''"


def zero_pad(value: str, width: int = 5) -> str:
    return f"repeat('0', greatest({width} - length({value}::VARCHAR), 0)) || {value}::VARCHAR"


def patient_key(value: str) -> str:
    return f"CASE WHEN {is_not_blank(f'{value}::VARCHAR')} THEN {zero_pad(value)} END"


def staff_key(name: str) -> str:
    return trimmed(f"replace(replace(lower({name}), 'dra. ', ''), 'dr. ', '')")


def extract_treatment_name(label: str) -> str:
    second_field = trimmed(f"split_part({label}, ' - ', 2)")
    return f"CASE WHEN {label} IS NOT NULL THEN {second_field} END"


def age_band(age: str) -> str:
    return f"CASE WHEN {age} < 30 THEN 'under_30' WHEN {age} >= 30 THEN '30_plus' ELSE 'unknown' END"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({trimmed(text)}, '{pattern}') THEN {value} END"


def _parse_valid_date(text: str, pattern: str, date_format: str) -> str:
    parsed = f"try_strptime({trimmed(text)}, '{date_format}')::DATE"
    return _if_matches(text, pattern, f"CASE WHEN year({parsed}) > 0 THEN {parsed} END")


def day(text: str) -> str:
    return _parse_valid_date(text, r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y")


def parse_appointment_date(text: str) -> str:
    iso = _parse_valid_date(text, r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")
    return f"coalesce({iso}, {day(text)})"


def minute(text: str) -> str:
    minute_of_day = f"epoch(TRY_CAST({trimmed(text)} || ':00' AS TIME))::INTEGER // 60"
    return _if_matches(text, r"([01]?\d|2[0-3]):[0-5]\d", minute_of_day)


def month_start(date: str) -> str:
    return f"date_trunc('month', {date})::DATE"


def month_name(month: str) -> str:
    return f"{list(MONTH_NAMES)}[{month}]"


def weekday_name(date: str) -> str:
    return f"{list(WEEKDAY_NAMES)}[isodow({date})]"


def whole(text: str, sql_type: str = "BIGINT") -> str:
    return _if_matches(text, r"[+-]?\d+", f"TRY_CAST({text} AS {sql_type})")


def parse_dot_decimal(text: str, precision: int = 18) -> str:
    return _if_matches(
        text, r"[+-]?\d+(\.\d+)?", f"TRY_CAST({text} AS DECIMAL({precision}, 2))"
    )


def european(text: str, precision: int = 18) -> str:
    return parse_dot_decimal(f"replace(replace({text}, '.', ''), ',', '.')", precision)


def total(amount: str) -> str:
    return f"sum({amount})::DECIMAL(28, 2)"


def total_or_zero(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 2)"


def ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Divide and round half away from zero using integer arithmetic, because DuckDB divides decimals as doubles."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    magnitude = (
        f"(2 * {10**places} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    scaled_quotient = (
        f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(30, 0)"
    )
    return f"({scaled_quotient} * {10**-places})::DECIMAL(18, {places})"


def mean(value: str, places: int = 2) -> str:
    return ratio(f"sum({value})", f"count({value})", places)


def percentage(numerator: str, denominator: str) -> str:
    return ratio(f"100 * ({numerator})", denominator)


def union_all(statements: list[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
