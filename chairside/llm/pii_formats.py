"""PII format definitions: regex patterns, validation, and conversion to and from mixed-radix digits."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.llm.frames import let


class PiiFormat:
    """Base PII format. By default, each letter and digit after `prefix` is permuted within its character class."""

    def __init__(self, kind: str, pattern: str, prefix: str = "") -> None:
        self.kind = kind
        self.pattern = pattern
        self.prefix = prefix

    def is_valid(self, value: Column) -> Column:
        """Check whether a value that matches the pattern is valid for this format."""
        return F.lit(True)

    def read(self, value: Column) -> Column:
        """Parse the replaceable parts of a value into an array of (`digit`, `radix`) structs."""
        replaceable_slots = F.filter(
            self._slots(value), lambda slot: slot["alphabet"].isNotNull()
        )
        return F.transform(
            replaceable_slots,
            lambda slot: _part(
                F.position(slot["char"], slot["alphabet"]) - 1,
                F.length(slot["alphabet"]),
            ),
        )

    def write(self, value: Column, digits: Column) -> Column:
        """Return `value` with its replaceable parts set from `digits`."""

        def append_char(acc: Column, slot: Column) -> Column:
            new_char = slot["alphabet"].substr(
                F.get(digits, acc["used"]).cast("int") + 1, F.lit(1)
            )
            n_used = acc["used"] + slot["alphabet"].isNotNull().cast("int")
            return F.struct(
                F.concat(acc["text"], F.coalesce(new_char, slot["char"])).alias("text"),
                n_used.alias("used"),
            )

        initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
        return F.aggregate(self._slots(value), initial, append_char)["text"]

    def alphabet(self, char: Column, preceding: Column) -> Column:
        """Return the allowed replacements for `char`, or null to keep it. `preceding` excludes the prefix."""
        return _char_class(
            char, string.digits, string.ascii_lowercase, string.ascii_uppercase
        )

    def _slots(self, value: Column) -> Column:
        def build_slots(prefix_len: Column) -> Column:
            def build_slot(char: Column, index: Column) -> Column:
                alphabet = F.when(
                    index >= prefix_len,
                    self.alphabet(
                        char, value.substr(prefix_len + 1, index - prefix_len)
                    ),
                )
                return F.struct(char.alias("char"), alphabet.alias("alphabet"))

            return F.transform(F.split(value, ""), build_slot)

        return let(
            F.length(F.regexp_extract(value, f"^(?:{self.prefix})", 0)), build_slots
        )


class Email(PiiFormat):
    """Email address. Replaces the local part and preserves the domain."""

    def alphabet(self, char: Column, preceding: Column) -> Column:
        return F.when(~preceding.contains("@"), super().alphabet(char, preceding))


class Secret(PiiFormat):
    """Password, token or API key. Hexadecimal keys remain hexadecimal."""

    def alphabet(self, char: Column, preceding: Column) -> Column:
        lower = string.ascii_lowercase
        upper = string.ascii_uppercase
        return _char_class(
            char, string.digits, lower[:6], lower[6:], upper[:6], upper[6:]
        )


class Phone(PiiFormat):
    """Phone number. Preserves the country code and a leading 0 or 1; other leading digits stay in the range 2-9."""

    def is_valid(self, value: Column) -> Column:
        return F.length(_extract_digits(value)).between(8, 15)

    def alphabet(self, char: Column, preceding: Column) -> Column:
        return F.when(
            preceding.rlike("[0-9]"), _char_class(char, string.digits)
        ).otherwise(_char_class(char, "23456789"))


class Card(PiiFormat):
    """Card number. Preserves the first digit (the industry identifier) and recomputes the Luhn check digit."""

    def is_valid(self, value: Column) -> Column:
        return self._luhn(value) == 0

    def read(self, value: Column) -> Column:
        return super().read(_drop_last_char(value))

    def write(self, value: Column, digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return F.concat(
                payload,
                F.pmod(-self._luhn(F.concat(payload, F.lit("0"))), F.lit(10)).cast(
                    "string"
                ),
            )

        return let(super().write(_drop_last_char(value), digits), append_check_digit)

    @staticmethod
    def _luhn(value: Column) -> Column:
        digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
        weighted = F.transform(digits, lambda digit, index: digit * (1 + index % 2))
        return F.aggregate(
            weighted,
            F.lit(0),
            lambda acc, term: (acc + term + (term > 9).cast("int")) % 10,
        )


class Iban(PiiFormat):
    """IBAN. Preserves the country code and recomputes the mod-97 check digits."""

    def is_valid(self, value: Column) -> Column:
        return (
            self._remainder(F.concat(F.substr(value, F.lit(5)), value.substr(1, 4)))
            == 1
        )

    def write(self, value: Column, digits: Column) -> Column:
        def build_iban(account: Column) -> Column:
            check_digits = 98 - self._remainder(
                F.concat(account, value.substr(1, 2), F.lit("00"))
            )
            return F.concat(
                value.substr(1, 2), F.lpad(check_digits.cast("string"), 2, "0"), account
            )

        return let(F.substr(super().write(value, digits), F.lit(5)), build_iban)

    @staticmethod
    def _remainder(text: Column) -> Column:
        numbers = F.transform(
            F.split(F.replace(text, F.lit(" ")), ""),
            lambda char: F.conv(char, 36, 10).cast("int"),
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )


class SpanishId(PiiFormat):
    """Spanish national id (DNI): eight digits followed by a check letter."""

    # The check letter for each remainder modulo 23.
    LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

    def is_valid(self, value: Column) -> Column:
        return value.endswith(self._letter(value))

    def read(self, value: Column) -> Column:
        return super().read(_drop_last_char(value))

    def write(self, value: Column, digits: Column) -> Column:
        return let(
            super().write(_drop_last_char(value), digits),
            lambda number: F.concat(number, self._letter(number)),
        )

    def _letter(self, value: Column) -> Column:
        return F.lit(self.LETTERS).substr(
            value.substr(1, 8).cast("int") % 23 + 1, F.lit(1)
        )


class SocialSecurityNumber(PiiFormat):
    """US Social Security number: area 001-899 (excluding 666), group 01-99 and serial 0001-9999."""

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike("^(?:000|666|9)|-00-|-0000")

    def read(self, value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[index].cast("int") for index in range(3)
        )
        return F.array(
            _part(area - 1 - (area > 666).cast("int"), 898),
            _part(group - 1, 99),
            _part(serial - 1, 9999),
        )

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class IpAddress(PiiFormat):
    """IPv4 address. Each octet stays below 256 and keeps its number of digits."""

    def is_valid(self, value: Column) -> Column:
        return (F.array_max(self._octets(value)) < 256) & ~value.rlike(r"(?:^|\.)0\d")

    def read(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            return _part(
                octet - self._lowest(octet),
                F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
            )

        return F.transform(self._octets(value), encode_octet)

    def write(self, value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            self._octets(value),
            digits,
            lambda octet, digit: self._lowest(octet) + digit,
        )
        return F.array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _octets(value: Column) -> Column:
        return F.split(value, r"\.").cast("array<int>")

    @staticmethod
    def _lowest(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


class Date(PiiFormat):
    """Calendar date from 1900 to 2099. A date maps to the same replacement date in every layout."""

    FIRST_DAY = "1900-01-01"
    # The 200-year range contains 17 * 4297 days.
    RADICES = (17, 4297)

    def __init__(self, layout: str) -> None:
        pattern = (
            layout.replace(".", r"\.")
            .replace("dd", "[0-3][0-9]")
            .replace("MM", "[01][0-9]")
        )
        super().__init__("date", pattern.replace("yyyy", "(?:19|20)[0-9]{2}"))
        self.layout = layout

    def is_valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def read(self, value: Column) -> Column:
        day_offset, (high_radix, low_radix) = (
            F.datediff(self._day(value), F.lit(self.FIRST_DAY)),
            self.RADICES,
        )
        return F.array(
            _part(F.floor(day_offset / low_radix), high_radix),
            _part(day_offset % low_radix, low_radix),
        )

    def write(self, value: Column, digits: Column) -> Column:
        date = F.date_add(
            F.lit(self.FIRST_DAY), (digits[0] * self.RADICES[1] + digits[1]).cast("int")
        )
        template = (
            self.layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return F.regexp_replace(date.cast("string"), "(.+)-(.+)-(.+)", template)

    def _day(self, value: Column) -> Column:
        fields = [
            value.substr(self.layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        ]
        return F.concat_ws("-", *fields).try_cast("date")


_SECRET_NAME_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)

# Formats are tried in order, so ambiguous dates are parsed as day-first.
FORMATS = (
    Email(
        "email", r"[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
    ),
    PiiFormat(
        "secret", r"AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}", prefix="AKIA|gh._"
    ),
    Secret(
        "secret",
        _SECRET_NAME_PATTERN + r"(?=[\w+/-]{0,255}\d)[\w+/-]{8,256}+",
        prefix=_SECRET_NAME_PATTERN,
    ),
    Iban(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        prefix="....",
    ),
    Card(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        prefix=".",
    ),
    SocialSecurityNumber("national_id", r"\d{3}-\d\d-\d{4}"),
    SpanishId("national_id", r"\d{8}-?[A-Z]"),
    IpAddress("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}"),
    *[
        Date(layout)
        for layout in (
            "yyyy-MM-dd",
            "yyyy/MM/dd",
            "dd/MM/yyyy",
            "dd.MM.yyyy",
            "dd-MM-yyyy",
            "MM/dd/yyyy",
        )
    ],
    Phone(
        "phone",
        r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        prefix=r"\+?1[ .-]",
    ),
    Phone("phone", r"\+\d(?:[ .-]?\d){7,14}", prefix=r"\+\d{1,3}(?=\D)|\+[17]|\+\d\d"),
)

# Every format contains one of these, and this prefilter is much cheaper than matching the full patterns.
PII_PREFILTER_PATTERN = r"[0-9@_]|AKIA"


def _part(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("long").alias("digit"), F.lit(radix).cast("long").alias("radix")
    )


def _char_class(char: Column, *alphabets: str) -> Column:
    return F.coalesce(
        *[F.when(F.lit(alphabet).contains(char), alphabet) for alphabet in alphabets]
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _drop_last_char(value: Column) -> Column:
    return value.substr(F.lit(1), F.length(value) - 1)
