"""Formatting of codes, labels and addresses for the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the premises types (dteloc) that are dwellings.
DWELLING_LABELS = {"1": "Maison", "2": "Appartement"}
# Legal status codes (ccodem) that the tax office uses for an estate, or a widow and heirs.
ESTATE_CODES = ("S", "V")
# Values of hlmsem that indicate social housing.
SOCIAL_HOUSING_CODES = ("5", "6")


def as_text(value: Column) -> Column:
    """Cast a code to string, the type used for all codes in joins and reports."""
    return value.cast("string")


def strip_leading_zeros(code: Column | str) -> Column:
    """Strip leading zeros: ``0010`` becomes ``10``, and ``0000`` becomes an empty string."""
    return F.regexp_replace(code, "^0+", "")


def department(id_com: Column | str) -> Column:
    """Extract the department prefix from a municipality code."""
    return F.substring(id_com, 1, 2)


def section_id(
    id_com: Column | str, prefix: Column | str, section: Column | str
) -> Column:
    """Build the nationally unique key of a cadastral section; null if any component is null."""
    return F.concat(id_com, prefix, section)


def search_label(
    section: Column | str, number: Column | str, commune: Column | str
) -> Column:
    """Build a parcel's search label, such as ``B 7 Villeneuve``; null if any component is null."""
    space = F.lit(" ")
    return F.concat(
        strip_leading_zeros(section), space, strip_leading_zeros(number), space, commune
    )


def street_address(
    number: Column | str, suffix: Column | str, street: Column | str
) -> Column:
    """Format the street address of premises; never null. A missing suffix leaves two spaces after the number."""
    return F.trim(F.array_join(F.array(number, suffix, street), " ", ""))


def compact_address(*parts: Column | str) -> Column:
    """Join the trimmed, non-empty parts of an address with single spaces."""
    return F.array_join(F.array_remove(F.array(*map(F.trim, parts)), ""), " ")


def dwelling_label(premises_type: Column | str) -> Column:
    """Look up the label for a house or flat; null for other premises types."""
    label_map = F.create_map(
        *(F.lit(text) for entry in DWELLING_LABELS.items() for text in entry)
    )
    return F.try_element_at(label_map, premises_type)


def flag_or_false(flag: Column | str) -> Column:
    """Coalesce a null flag to false."""
    return F.coalesce(flag, F.lit(False))


def built_flag(column: str) -> Column:
    """Return ``1`` for a parcel that is built on, otherwise null."""
    return F.when(F.col(column) == "1", "1")


def estate_known(legal_status: Column | str) -> Column:
    """Return whether the tax office already records the account as an estate."""
    return flag_or_false(F.trim(legal_status).isin(*ESTATE_CODES))


def lot_share(numerator: str, denominator: str) -> Column:
    """Compute a lot's share of its condominium; null unless both terms are unsigned integers and the denominator is nonzero."""

    def parse_unsigned_int(column: str) -> Column:
        return F.when(
            F.col(column).rlike(r"\A *[0-9]{1,9} *\z"), F.col(column).try_cast("int")
        )

    return F.try_divide(parse_unsigned_int(numerator), parse_unsigned_int(denominator))
