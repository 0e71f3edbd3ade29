"""Clinic domain expressions for patient and staff keys, treatment labels, statuses and age bands."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.functions.text import (
    ColumnOrName,
    as_column,
    folded,
    is_not_blank,
    pad_id,
)

PATIENT_ID_WIDTH = 5
TREATMENT_ID_WIDTH = 3

# Titles that prefix staff names in source documents, in removal order.
TITLES = ("dra. ", "dr. ")

# Separates the fields of a treatment label such as "061 - Limpieza bucal - Fase 1".
LABEL_SEPARATOR = " - "


@dataclass(frozen=True)
class AppointmentStatuses:
    """Lowercase source status values for each appointment outcome."""

    attended: tuple[str, ...] = ("attended",)
    cancelled: tuple[str, ...] = ("cancelled",)
    no_show: tuple[str, ...] = ("no_show",)
    scheduled: tuple[str, ...] = ("scheduled",)


@dataclass(frozen=True)
class QuoteStatuses:
    """Lowercase source values for each quote status."""

    accepted: str = "accepted"
    rejected: str = "rejected"
    pending: str = "pending"


APPOINTMENT_STATUSES = AppointmentStatuses()
QUOTE_STATUSES = QuoteStatuses()

# Values returned by `outcome` for appointments that did not take place.
LOST_OUTCOMES = ("cancelled", "no_show")


def patient_key(patient_id: ColumnOrName) -> Column:
    """Normalize a string or numeric patient ID to a zero-padded join key, or null if blank."""
    text = as_column(patient_id).cast("string")
    return F.when(is_not_blank(text), pad_id(text, PATIENT_ID_WIDTH))


def parse_patient_number(patient_id: ColumnOrName) -> Column:
    """Parse a string ID as the integer used by invoices and payments; null if no integer pads to the same key.

    Casting on the patient side lets those much larger tables join on their integer key without conversion.
    """
    number = F.coalesce(
        as_column(patient_id).try_cast("long"),
        F.ltrim(patient_id, F.lit("0")).try_cast("long"),
    )
    return F.when(
        pad_id(number, PATIENT_ID_WIDTH) == pad_id(patient_id, PATIENT_ID_WIDTH), number
    )


def staff_key(raw_name: ColumnOrName) -> Column:
    """Build the staff list join key by lowercasing a professional's name, removing titles and trimming."""
    name = F.lower(raw_name)
    for title in TITLES:
        name = F.replace(name, F.lit(title), F.lit(""))
    return F.trim(name)


def extract_treatment_name(label: ColumnOrName) -> Column:
    """Extract the trimmed second field of a treatment label; empty if absent, null if the label is null."""
    separator_pos = F.instr(label, LABEL_SEPARATOR)
    after_code = F.substr(label, separator_pos + len(LABEL_SEPARATOR))
    return F.when(separator_pos == 0, "").otherwise(
        F.trim(F.substring_index(after_code, LABEL_SEPARATOR, 1))
    )


def outcome(
    status: ColumnOrName, statuses: AppointmentStatuses = APPOINTMENT_STATUSES
) -> Column:
    """Map a raw status to attended, cancelled, no_show or scheduled, or null if unrecognized."""
    pairs = [
        F.lit(text)
        for name, aliases in vars(statuses).items()
        for alias in aliases
        for text in (alias, name)
    ]
    return F.try_element_at(F.create_map(*pairs), folded(status))


def age_band(age: ColumnOrName, edges: Sequence[int] = (30,)) -> Column:
    """Bucket ages by `edges` (lower bound inclusive), e.g. under_30, 30_to_59, 60_plus, or unknown if null."""
    age = as_column(age)
    edges = sorted(edges)
    band = F.when(age.isNull(), "unknown").when(age < edges[0], f"under_{edges[0]}")
    for low, high in pairwise(edges):
        band = band.when(age < high, f"{low}_to_{high - 1}")
    return band.otherwise(f"{edges[-1]}_plus")
