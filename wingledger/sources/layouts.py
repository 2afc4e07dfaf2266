"""Member feed layouts. Layouts are declarative, so adding a source only requires a new ``Layout``."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from wingledger.functions import dates
from wingledger.schemas import LONG, INGESTION_METADATA_FIELDS, STRING, build_schema


@dataclass(frozen=True, eq=False)
class Layout:
    """The column mapping and date formats of one source's member records.

    ``columns`` maps each source column, in file order, to its staging field. Regional layouts have no
    country column and set ``country`` instead; ``also_named`` lists aliases for that country in file
    names. ``absent_dob`` is a case-insensitive sentinel value for an unknown date of birth.
    """

    name: str
    columns: Mapping[str, str]
    date_form: dates.DateFormat
    dob_form: dates.DateFormat | None = None
    country: str | None = None
    absent_dob: str | None = None
    also_named: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The raw feed schema: a record ID, every source column as a string, and ingestion metadata."""
        return build_schema(
            record_id=LONG,
            **dict.fromkeys(self.columns, STRING),
            **INGESTION_METADATA_FIELDS,
        )

    def source_of(self, field: str) -> str | None:
        """Return the source column mapped to a staging field, or ``None`` if it is unmapped."""
        return next(
            (
                column
                for column, target_field in self.columns.items()
                if target_field == field
            ),
            None,
        )

    def form_of(self, field: str) -> dates.DateFormat:
        """Return the source date format for a field."""
        return self.dob_form if field == "dob" and self.dob_form else self.date_form


# Column mappings and date formats for each source.
USA = Layout(
    name="USA",
    country="USA",
    columns={
        "unique_id": "member_id",
        "member_name": "member_name",
        "tier_type": "tier_code",
        "date_of_birth": "dob",
        "date_of_enrollment": "enrollment_date",
        "date_of_flight": "flight_date",
    },
    date_form=dates.ISO,
    absent_dob="NULL",
)
AUS = Layout(
    name="AUS",
    country="AUS",
    also_named=("AUSTRALIA",),
    columns={
        "id": "member_id",
        "name": "member_name",
        "tier_code": "tier_code",
        "enrollment_date": "enrollment_date",
        "flight_date": "flight_date",
    },
    date_form=dates.MONTH_FIRST,
)
IND = Layout(
    name="IND",
    country="IND",
    also_named=("INDIA",),
    columns={
        "id": "member_id",
        "name": "member_name",
        "dob": "dob",
        "tier_code": "tier_code",
        "enrollment_date": "enrollment_date",
        "individual_or_corporate": "individual_or_corporate",
        "flight_date": "flight_date",
    },
    date_form=dates.MONTH_FIRST_SLASHED,
)
FORMAL = Layout(
    name="FORMAL",
    columns={
        "member_name": "member_name",
        "member_id": "member_id",
        "enrollment_date_raw": "enrollment_date",
        "flight_date_raw": "flight_date",
        "tier_code": "tier_code",
        "agent_name": "agent_name",
        "state": "state",
        "country": "country",
        "post_code_raw": "post_code",
        "dob_raw": "dob",
        "active_member": "active_member",
    },
    date_form=dates.YEAR_FIRST,
    dob_form=dates.DAY_FIRST,
)
# The web portal sends the FORMAL fields as JSON. A distinct name separates its batches from the formal feed's.
PORTAL = replace(FORMAL, name="PORTAL")

# Regional feeds load into their own target tables. Only central feeds load into the member dimension.
REGIONAL_LAYOUTS = (USA, AUS, IND)
CENTRAL_LAYOUTS = (FORMAL, PORTAL)


def get_country_layout(
    country: str, layouts: tuple[Layout, ...] = REGIONAL_LAYOUTS
) -> Layout:
    """Return the layout for a country's regional office. Raise ``ValueError`` if there is none."""
    for layout in layouts:
        if layout.country == country:
            return layout
    raise ValueError(
        f"no layout for country {country!r}; there are {[layout.country for layout in layouts]}"
    )
