"""The load contract and the table schemas of the store and the warehouse.

The contract lists every column a return file may carry, in rule order: the
two keys, then the 36 amounts.  Rule order matters because a line's first
error classifies it in the warehouse.  Table and column names, statuses and
error codes are the data interface and keep their Spanish names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnRule:
    """One column of the load contract and the rules that apply to it."""

    position: int
    name: str
    description: str
    storage_type: str
    required: bool = False
    non_negative: bool = False
    expects_load_year: bool = False

    @property
    def is_key(self) -> bool:
        return self.storage_type in ("bigint", "int")


# The two natural-key columns of a declaration.
RFC = "rfc_anon"
YEAR = "ejercicio"
KEYS = (RFC, YEAR)

# The 36 amount columns, in contract order, with their meaning.  The three
# signed ones (profit before profit sharing, tax profit, taxable result) may be
# negative; every other amount must not be.
_MEASURES = [
    ("it_aa", "Cumulative taxable income", True),
    ("td_aa", "Authorised deductions", True),
    ("upaptu_c_aa", "Profit or loss before profit sharing", False),
    ("ptu_aa", "Employee profit sharing paid", True),
    ("ufe_c_aa", "Tax profit of the year", False),
    ("pfe_c_aa", "Tax loss of the year", True),
    ("pfea_aa", "Losses of earlier years applied", True),
    ("dafpe_aa", "Extra deduction for first jobs", True),
    ("rfis_c_aa", "Taxable result", False),
    ("isreje_c_aa", "Income tax of the year", True),
    ("cfdim_aa", "Relief for assembly plants", True),
    ("rpm_aa", "Assembly-plant investment credit", True),
    ("orisr_aa", "Other income-tax reductions", True),
    ("impceje_c_aa", "Tax incurred in the year", True),
    ("estec_aa", "Research and development incentive", True),
    ("escine_aa", "Film production incentive", True),
    ("estea_aa", "Theatre production incentive", True),
    ("otroes_aa", "Other incentives", True),
    ("totes_c_aa", "Total incentives", True),
    ("ppcon_aa", "Advance payments to the parent company", True),
    ("ppef_aa", "Advance payments to the federation", True),
    ("imrc_aa", "Tax withheld from the taxpayer", True),
    ("imape_aa", "Creditable tax paid abroad", True),
    ("imad_aa", "Creditable tax on dividends", True),
    ("cfietu_aa", "Flat-tax credit for excess deductions", True),
    ("imccfc_aa", "Consolidation tax payable", True),
    ("imccfe_aa", "Consolidation tax paid in excess", True),
    ("occ_aa", "Other amounts payable", True),
    ("ocf_aa", "Other amounts in favour", True),
    ("difcar_c_aa", "Difference payable", True),
    ("diffav_c_aa", "Difference in favour", True),
    ("imide_aa", "Creditable cash-deposit tax", True),
    ("impsun_aa", "Creditable luxury-goods tax", True),
    ("isrcareje_c_aa", "Income tax payable for the year", True),
    ("isrpeimpac_aa", "Overpaid income tax applied to asset tax", True),
    ("isrfaveje_c_aa", "Income tax in favour for the year", True),
]

AMOUNT_TYPE = "decimal(20,4)"

CONTRACT: tuple[ColumnRule, ...] = (
    ColumnRule(1, RFC, "Anonymised taxpayer identifier", "bigint", required=True),
    ColumnRule(2, YEAR, "Fiscal year of the return", "int", required=True, expects_load_year=True),
) + tuple(
    ColumnRule(i + 3, name, desc, AMOUNT_TYPE, non_negative=nonneg)
    for i, (name, desc, nonneg) in enumerate(_MEASURES)
)

CONTRACT_COLUMNS: tuple[str, ...] = tuple(c.name for c in CONTRACT)
MEASURES: tuple[str, ...] = tuple(c.name for c in CONTRACT if not c.is_key)

# Cross-checks: profit before profit sharing is income minus deductions, and
# total incentives are the sum of the four individual incentives.
DIFFERENCE_CHECK = ("it_aa", "td_aa", "upaptu_c_aa")
SUM_CHECK_PARTS = ("estec_aa", "escine_aa", "estea_aa", "otroes_aa")
SUM_CHECK_TOTAL = "totes_c_aa"
TOLERANCE = "0.01"

# Declaration statuses, run statuses and error codes as stored.
VALID = "Valido"
INVALID = "Invalido"
PENDING = "Pendiente"
RUN_STARTED = "Iniciado"
RUN_FAILED = "Fallido"
RUN_DONE = "Completado"
RUN_DONE_WITH_ERRORS = "CompletadoConErrores"

E_REQUIRED = "OBLIGATORIO_FALTANTE"
E_TYPE = "TIPO_DATO_INESPERADO"
E_UNEXPECTED = "VALOR_INESPERADO"
E_NEGATIVE = "NEGATIVO_NO_PERMITIDO"
E_DIFFERENCE = "INCONSISTENCIA_UPAPTU"
E_SUM = "INCONSISTENCIA_TOTES"
E_INSERT = "ERROR_INSERCION_BD"
E_INSERT_INVALID = "ERROR_INSERCION_BD_INVALIDO"

F_DIFFERENCE = "UPAPTU_C_AA_CROSSCHECK"
F_SUM = "TOTES_C_AA_CROSSCHECK"
F_INSERT = "GENERAL_INSERT"
F_INSERT_INVALID = "GENERAL_INSERT_INVALID"

NO_ERROR = "NINGUNO"
OTHER = "OTRO"
DEFAULT_USER = "etl_script"

# The data-quality dimension: fixed (status, principal error) pairs, keys 1-4.
QUALITY_PAIRS: tuple[tuple[int, str, str], ...] = (
    (1, VALID, NO_ERROR),
    (2, INVALID, E_DIFFERENCE),
    (3, INVALID, E_SUM),
    (4, INVALID, OTHER),
)
OTHER_QUALITY_KEY = 4

# Line outcomes of a load.
OUT_VALID = "valid"
OUT_INVALID = "invalid"
OUT_DUPLICATE = "duplicate"
OUT_REJECTED = "rejected"

# Amounts at or above this magnitude after rounding to 4 places cannot be stored.
STORAGE_LIMIT = 10**16
# Parsed amounts keep 10 decimals and must stay below this magnitude.
VALUE_LIMIT = 10**20
VALUE_TYPE = "decimal(30,10)"


def _fields(spec: list[tuple[str, str, bool]]) -> T.StructType:
    parsers = {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "string": T.StringType(),
        "timestamp_ntz": T.TimestampNTZType(),
        "boolean": T.BooleanType(),
        AMOUNT_TYPE: T.DecimalType(20, 4),
    }
    return T.StructType([T.StructField(n, parsers[t], nullable) for n, t, nullable in spec])


_AMOUNT_FIELDS = [(m, AMOUNT_TYPE, True) for m in MEASURES]

DECLARATIONS = "declaraciones_pm_anuales"
RUN_LOG = "procesamientologdeclaraciones"
ERRORS = "erroresvalidaciondeclaraciones"
DIM_TAXPAYER = "dim_contribuyente"
DIM_TIME = "dim_tiempo"
DIM_QUALITY = "dim_calidad_dato"
FACT = "fact_declaraciones"

STORE_TABLES = (DECLARATIONS, RUN_LOG, ERRORS)
WAREHOUSE_TABLES = (DIM_TAXPAYER, DIM_TIME, DIM_QUALITY, FACT)
# Children before parents: the order in which tables are emptied.
PURGE_ORDER = (ERRORS, FACT, DECLARATIONS, RUN_LOG, DIM_TAXPAYER, DIM_TIME, DIM_QUALITY)

SCHEMAS: dict[str, T.StructType] = {
    DECLARATIONS: _fields(
        [("id_declaracion", "bigint", False), (RFC, "bigint", False), (YEAR, "int", False)]
        + _AMOUNT_FIELDS
        + [("fechacarga", "timestamp_ntz", True), ("estadovalidacion", "string", True)]
    ),
    RUN_LOG: _fields(
        [
            ("logid", "bigint", False),
            ("nombrearchivo", "string", True),
            ("fechahorainicio", "timestamp_ntz", True),
            ("fechahorafin", "timestamp_ntz", True),
            ("estadogeneral", "string", True),
            ("totalregistrosarchivo", "bigint", True),
            ("registrosprocesados", "bigint", True),
            ("registrosvalidoscargados", "bigint", True),
            ("registrosinvalidos", "bigint", True),
            ("mensaje", "string", True),
            ("usuarioejecucion", "string", True),
        ]
    ),
    ERRORS: _fields(
        [
            ("errorid", "bigint", False),
            ("id_declaracion_fk", "bigint", True),
            ("rfc_anon_ref", "bigint", True),
            ("ejercicio_ref", "int", True),
            ("logid_fk", "bigint", True),
            ("nombrecampo", "string", True),
            ("valorcampoproblematico", "string", True),
            ("codigoerror", "string", True),
            ("descripcionerror", "string", True),
            ("fechahoraerror", "timestamp_ntz", True),
        ]
    ),
    DIM_TAXPAYER: _fields([("contribuyente_key", "bigint", False), (RFC, "bigint", False)]),
    DIM_TIME: _fields([("tiempo_key", "bigint", False), (YEAR, "int", False)]),
    DIM_QUALITY: _fields(
        [
            ("calidad_key", "bigint", False),
            ("estado_validacion", "string", False),
            ("codigo_error_principal", "string", False),
        ]
    ),
    FACT: _fields(
        [
            ("declaracion_key", "bigint", False),
            ("contribuyente_key", "bigint", False),
            ("tiempo_key", "bigint", False),
            ("calidad_key", "bigint", False),
        ]
        + _AMOUNT_FIELDS
    ),
}

FACT_KEYS = ("contribuyente_key", "tiempo_key", "calidad_key")


def columns_of(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns in order, cast to their stored types."""
    return df.selectExpr(*[cast_sql(f) for f in SCHEMAS[table].fields])


def cast_sql(field: T.StructField, present: bool = True) -> str:
    """SQL for a column cast to its stored type, or for a null of that type."""
    return f"CAST({f'`{field.name}`' if present else 'NULL'} AS {field.dataType.simpleString()}) AS `{field.name}`"


def contract_from_rules(rules: DataFrame) -> tuple[ColumnRule, ...]:
    """Build a contract from a column_rules table (a few dozen rows)."""
    rows = rules.orderBy("position").collect()
    return tuple(
        ColumnRule(
            int(r["position"]),
            r["column_name"],
            r["description"],
            r["storage_type"],
            bool(r["required"]),
            bool(r["non_negative"]),
            bool(r["expects_load_year"]),
        )
        for r in rows
    )
