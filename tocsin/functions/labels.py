"""Expressions for packed label strings such as ``water-1;food-0`` and for label names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_SEPARATOR = ";"
FLAG_SEPARATOR = "-"

# At most 18 digits, so that every well-formed flag fits a 64-bit integer.
_ENTRY = r"[^;-]*+- *+\+?[0-9]{1,18}+ *+"
_POSITIVE_ENTRY = r"\A[^-]*+- *+\+?0{0,17}1 *+\z"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def split_entries(packed: Column) -> Column:
    """Split a packed string into entries, keeping empty ones."""
    return F.split(packed, ENTRY_SEPARATOR)


def is_well_formed(entry: Column) -> Column:
    """Check whether an entry consists of a name, exactly one hyphen and a non-negative integer."""
    return entry.rlike(rf"\A{_ENTRY}\z")


def entry_name(entry: Column) -> Column:
    """Return the raw text before the hyphen."""
    return F.substring_index(entry, FLAG_SEPARATOR, 1)


def entry_flag_text(entry: Column) -> Column:
    """Return the raw text after the hyphen."""
    return F.substring_index(entry, FLAG_SEPARATOR, -1)


def entry_flag(entry: Column) -> Column:
    """Parse an entry's flag as a long, or return null if the entry is malformed."""
    return F.when(is_well_formed(entry), entry_flag_text(entry).try_cast("long"))


def entry_error(entry: Column) -> Column:
    """Return an entry's error code (``missing``, ``hyphens`` or ``flag``), or null if valid."""
    return (
        F.when(entry.isNull(), "missing")
        .when(is_well_formed(entry), None)
        .when(F.size(F.split(entry, FLAG_SEPARATOR)) != 2, "hyphens")
        .otherwise("flag")
    )


def is_positive(entry: Column) -> Column:
    """Check whether an entry is well-formed and its flag equals 1."""
    # Most flags are 0, so check the last character first to short-circuit the much slower regex.
    return ~entry.endswith("0") & entry.rlike(_POSITIVE_ENTRY)


def positive_names(packed: Column) -> Column:
    """Return the names of the positive entries in a packed string, including duplicates."""
    entries = split_entries(F.coalesce(packed, F.lit("")))
    return F.transform(F.filter(entries, is_positive), entry_name)


def broken_entries(packed: Column) -> Column:
    """Return malformed entries as (``entry_no``, ``entry``, ``reason``) structs, or null if none.

    A null string counts as one missing entry. Valid strings are scanned once and never split.
    """

    def validate_entry(entry: Column, index: Column) -> Column:
        entry_no = (index + 1).cast("long").alias("entry_no")
        return F.struct(
            entry_no, entry.alias("entry"), entry_error(entry).alias("reason")
        )

    entries = F.transform(
        F.coalesce(split_entries(packed), F.array(packed)), validate_entry
    )
    is_malformed = packed.isNull() | ~packed.rlike(rf"\A{_ENTRY}(?:;{_ENTRY})*+\z")
    return F.when(
        is_malformed, F.filter(entries, lambda entry: entry["reason"].isNotNull())
    )


def count_broken_entries(packed: Column) -> Column:
    """Count malformed entries; a null string counts as one."""
    return F.coalesce(F.array_size(broken_entries(packed)), F.lit(0))


def join_names(names: Column) -> Column:
    """Deduplicate label names, sort them by code point and join them into one string."""
    return F.array_join(F.sort_array(F.array_distinct(names)), ENTRY_SEPARATOR)


def display_name(name: Column) -> Column:
    """Format a label name for display, e.g. ``4g_outage`` becomes ``4G Outage``.

    ``initcap`` treats only spaces as word boundaries, so it is applied to each run of letters.
    """
    spaced_name = F.translate(name, "_", " ")
    segments = F.regexp_extract_all(
        spaced_name, F.lit(f"[{_CASED}]++|[^{_CASED}]++"), 0
    )
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")


def is_on(flag: Column) -> Column:
    """Return true if a logged flag equals 1, and false for null or any other value."""
    return flag.eqNullSafe(1)
