"""Expressions for parsing and bucketing leases, storeys and floor areas."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from flatmart.functions.bands import band_by_edges, band_by_values
from flatmart.functions.text import lenient_int, number_before_unit, split_item

# Floor-area bands: edges in square metres, and the labels used in reports.
AREA_EDGES = (70, 80, 90)
AREA_LABELS = ("< 70 sqm", "70-79 sqm", "80-89 sqm", ">= 90 sqm")

# Lease bands: edges in remaining years, and the Vietnamese labels used in reports
# (very old, old, medium, very new).
LEASE_EDGES = (50, 70, 90)
LEASE_LABELS = (
    "4. Rat cu (< 50 nam)",
    "3. Cu (50 - 69 nam)",
    "2. Trung binh (70 - 89 nam)",
    "1. Rat moi (>= 90 nam)",
)

# Storey ranges for each floor band. Price comparisons include one extra range in the mid band.
LOW_STOREYS = ("01 TO 03", "04 TO 06")
MID_STOREYS = ("07 TO 09", "10 TO 12")
MID_STOREYS_FOR_PRICES = (*MID_STOREYS, "13 TO 15")

# Nearly all values use these fixed-width formats, which parse three times faster by position.
_STANDARD_LEASE_PATTERN = r"\A[0-9]{2} years [0-9]{2} month"
_STANDARD_STOREY_PATTERN = r"\A[0-9]{2} TO [0-9]{2}\z"


def lease_years(remaining_lease: Column) -> Column:
    """The years in a text such as "61 years 04 months"; 0 if not stated."""
    return number_before_unit(remaining_lease, "year")


def lease_months(remaining_lease: Column) -> Column:
    """The months in a text such as "61 years 04 months"; 0 if not stated."""
    return number_before_unit(remaining_lease, "month")


def remaining_lease_months(remaining_lease: Column) -> Column:
    """Convert the remaining lease to months for the price models. A unitless "70" yields 0."""
    fast_path = 12 * _parse_two_digits(remaining_lease, 1) + _parse_two_digits(
        remaining_lease, 10
    )
    fallback = 12 * lease_years(remaining_lease).cast("bigint") + lease_months(
        remaining_lease
    )
    return when(remaining_lease.rlike(_STANDARD_LEASE_PATTERN), fast_path).otherwise(
        fallback
    )


def leading_lease_years(remaining_lease: Column) -> Column:
    """Parse the first token as remaining years for market reports. A unitless "70" yields 70."""
    return lenient_int(split_item(remaining_lease, " ", 0))


def storey_bounds(storey_range: Column) -> tuple[Column, Column]:
    """Parse the bounds of a range such as "10 TO 12". An unparseable bound is null."""
    lower, upper = (split_item(storey_range, " TO ", index) for index in (0, 1))
    return lenient_int(lower, allow_padding=True), lenient_int(
        upper, allow_padding=True
    )


def storey_midpoint(storey_range: Column) -> Column:
    """Return the midpoint of a storey range, or null if either bound is unparseable."""
    lower, upper = storey_bounds(storey_range)
    fast_path = _parse_two_digits(storey_range, 1) + _parse_two_digits(storey_range, 7)
    fallback = lower.cast("bigint") + upper
    return (
        when(storey_range.rlike(_STANDARD_STOREY_PATTERN), fast_path).otherwise(
            fallback
        )
        / 2
    )


def area_band(floor_area: Column) -> Column:
    """Return the floor-area band. Null areas fall into the largest band."""
    return band_by_edges(
        floor_area, AREA_EDGES, AREA_LABELS, null_label=AREA_LABELS[-1]
    )


def lease_band(remaining_lease: Column) -> Column:
    """Return the remaining-lease band. Unparseable leases fall into the oldest band."""
    years = leading_lease_years(remaining_lease)
    return band_by_edges(years, LEASE_EDGES, LEASE_LABELS, null_label=LEASE_LABELS[0])


def floor_band(storey_range: Column) -> Column:
    """Return the floor band for sales counts. Null storey ranges fall into the high band."""
    bands = {"Low Floor": LOW_STOREYS, "Mid Floor": MID_STOREYS}
    return band_by_values(
        storey_range, bands, default="High Floor", null_label="High Floor"
    )


def storey_price_band(storey_range: Column) -> Column:
    """Return the floor band for price comparisons, or null if the storey range is null."""
    bands = {"low": LOW_STOREYS, "mid": MID_STOREYS_FOR_PRICES}
    return band_by_values(storey_range, bands, default="high")


def _parse_two_digits(text: Column, position: int) -> Column:
    return text.substr(position, 2).cast("int")
