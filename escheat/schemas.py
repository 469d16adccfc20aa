"""Schema definitions for the source tables and reports.

Codes and dates are strings because codes have leading zeros and dates can be partial or malformed.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LAMBERT_93 = 2154

# Date format of each string column that holds a date.
DATE_FORMATS = {
    "jdatnss": "dd/MM/yyyy",
    "jdatat": "dd/MM/yyyy",
    "date_naissance": "yyyy-MM-dd",
    "date_deces": "yyyy-MM-dd",
}


def _build_schema(columns: str, **column_types: DataType) -> StructType:
    """Build a schema from space-separated column names; columns not in ``column_types`` default to strings."""
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in columns.split()
        ]
    )


@dataclass(frozen=True)
class Table:
    """A source table definition. Optional columns aren't used by either report and may be missing from the source."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.optional]


COMMUNES = Table("commune", _build_schema("id_com texte"))
PARCELS = Table(
    "parcelle",
    _build_schema("id_par id_com parcelle section pre geom", geom=BinaryType()),
)
OWNERS = Table(
    "proprietaire",
    _build_schema("id_dnupro dnomlp dprnlp jdatnss ccodem"),
    optional=("ccodem",),
)
DEATHS = Table("personnes_deces", _build_schema("nom prenom date_naissance date_deces"))
PARCEL_LINKS = Table(
    "nb_10_parcelle",
    _build_schema(
        "id_par id_com id_dnupro dnvoiri dindic cconvo dvoilib dcntpa gparbat",
        dcntpa=LongType(),
    ),
    optional=("id_com", "dnvoiri", "dindic", "cconvo", "dvoilib"),
)
LOTS = Table(
    "lot_local",
    _build_schema("id_local klot dnulot dnumql ddenql"),
    optional=("dnumql", "ddenql"),
)
PREMISES = Table(
    "bati_0010_local",
    _build_schema(
        "id_local id_par id_dnupro id_com ccocom ccodep dteloc cconlc dnatlc dnvoiri dindic dvoilib "
        "dnubat nesc dniv dpor jannat dvltrt hlmsem jdatat",
        dvltrt=LongType(),
    ),
    optional=(
        "ccocom",
        "dnatlc",
        "dnubat",
        "nesc",
        "dniv",
        "dpor",
        "jannat",
        "dvltrt",
        "hlmsem",
        "jdatat",
    ),
)

EARLIER_OWNERS = Table(
    "proprietaire_prec",
    _build_schema(
        "compte patronyme prenoms naissance millesime",
        naissance=DateType(),
        millesime=IntegerType(),
    ),
    optional=("millesime",),
)
NOTICES = Table(
    "deces_avis",
    _build_schema(
        "id_avis emis_le nom prenom date_naissance date_deces",
        id_avis=LongType(),
        emis_le=TimestampType(),
    ),
)
DEATH_FILE_LINES = Table(
    "deces_fichiers", _build_schema("fichier num_ligne ligne", num_ligne=LongType())
)
TRANSFERS = Table(
    "mutation_local",
    _build_schema(
        "id_mutation emis_le id_local nature id_dnupro jdatat",
        id_mutation=LongType(),
        emis_le=TimestampType(),
    ),
)
VERIFICATIONS = Table(
    "verifications",
    _build_schema(
        "id_verif id_dnupro dnomlp dprnlp jdatnss nom prenom date_naissance date_deces meme_personne",
        id_verif=LongType(),
        meme_personne=BooleanType(),
    ),
)

LAND_TABLES = (COMMUNES, PARCELS, OWNERS, PARCEL_LINKS, LOTS, PREMISES)
REPORT_SOURCES = (*LAND_TABLES, DEATHS)
ALL_TABLES = (
    *REPORT_SOURCES,
    EARLIER_OWNERS,
    NOTICES,
    DEATH_FILE_LINES,
    TRANSFERS,
    VERIFICATIONS,
)

PARCEL_REPORT = _build_schema(
    "age id_com parcelle section id_par id_sec commune recherche contenance geom "
    "date_deces deces_recent deces_ancien gparbat",
    age=IntegerType(),
    contenance=LongType(),
    geom=BinaryType(),
    deces_recent=BooleanType(),
    deces_ancien=BooleanType(),
)
PREMISES_REPORT = _build_schema(
    "id_local klot num_lot id_com commune dep adresse type_local nature_local age_proprietaire "
    "date_deces deces_recent deces_ancien deces_tres_ancien geom",
    age_proprietaire=IntegerType(),
    deces_recent=BooleanType(),
    deces_ancien=BooleanType(),
    deces_tres_ancien=BooleanType(),
    geom=BinaryType(),
)
DWELLING_REPORT = StructType(
    [field for field in PREMISES_REPORT if field.name not in ("klot", "num_lot")]
)
