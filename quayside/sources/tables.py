"""Input table schemas and loaders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.expressions import quoted
from quayside.functions.numbers import finite
from quayside.functions.parsing import parse_as
from quayside.operators.rows import normalize_columns
from quayside.runtime import get_or_compute
from quayside.storage import list_paths, read_table

# A row's position in its source file. It defines the ordering behind "first" and "previous".
ROW_NO = "row_no"
WATERWAY = "waterway_id"


@dataclass(frozen=True)
class TableSpec:
    """An input table definition: column types, business key and the name of its clean table."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    clean_name: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def file_columns(self) -> dict[str, str]:
        """The required CSV columns. Row number and waterway ID are derived from the file itself."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in (ROW_NO, WATERWAY)
        }


LOGISTICS = TableSpec(
    "logistics_index",
    {
        ROW_NO: "bigint",
        "country": "string",
        "iso3": "string",
        "rank": "bigint",
        "lpi_score": "double",
        "customs": "double",
        "infrastructure": "double",
        "logistics_quality": "double",
        "tracking_tracing": "double",
        "timeliness": "double",
        "international_shipments": "double",
    },
    key=("country", "iso3"),
    clean_name="lpi_clean",
)
PORTS = TableSpec(
    "ports",
    {
        ROW_NO: "bigint",
        "port_name": "string",
        "country": "string",
        "iso3": "string",
        "latitude": "double",
        "longitude": "double",
        "max_depth": "string",
        "anchorage": "string",
        "drydock": "string",
        "railway": "string",
        "congestion_index": "double",
        "harbor_size": "string",
        "annual_teu_millions": "double",
    },
    key=("port_name", "country"),
    clean_name="ports_clean",
)
TRADE = TableSpec(
    "trade_flows",
    {
        ROW_NO: "bigint",
        "year": "bigint",
        "reporter": "string",
        "partner": "string",
        "flow": "string",
        "reporter_iso": "string",
        "partner_iso": "string",
        "trade_value_usd": "double",
    },
    key=("year", "reporter", "partner", "flow"),
    clean_name="trade_clean",
)
CANAL = TableSpec(
    "canal_traffic",
    {
        ROW_NO: "bigint",
        WATERWAY: "bigint",
        "date": "string",
        "northbound": "bigint",
        "southbound": "bigint",
        "total_transits": "bigint",
        "event_flag": "string",
    },
    clean_name="suez_clean",
)
ROUTES = TableSpec(
    "road_routes",
    {
        ROW_NO: "bigint",
        "start_port": "string",
        "destination_city": "string",
        "country_iso": "string",
        "distance_km": "double",
        "duration_minutes": "double",
        "risk_level": "string",
    },
    key=("start_port", "destination_city"),
    clean_name="routes_clean",
)
MARKERS = TableSpec(
    "canal_markers",
    {
        "marker_id": "bigint",
        WATERWAY: "bigint",
        "marker_date": "date",
        "label": "string",
    },
)
DELIVERIES = TableSpec(
    "csv_deliveries", {"file_id": "bigint", "dataset": "string", "content": "string"}
)
DEMAND = TableSpec(
    "city_demand",
    {"demand_id": "bigint", "destination_city": "string", "demand_teu": "bigint"},
)
CAPACITY = TableSpec(
    "port_capacity",
    {
        "terminal_id": "bigint",
        "port_name": "string",
        "iso3": "string",
        "spare_teu": "bigint",
    },
)

RAW_TABLES = (LOGISTICS, PORTS, TRADE, CANAL, ROUTES)


def conform_to_schema(
    df: DataFrame,
    column_types: Mapping[str, str],
    source_name: str,
    keep_extra: bool = False,
) -> DataFrame:
    """Select the declared columns by normalized name and cast them to their declared types.

    Non-finite numbers and unparseable values become null. A missing column or an unparseable
    ``row_no`` raises an error. With ``keep_extra``, undeclared columns are appended unchanged.
    """
    df = normalize_columns(df)
    actual_types = dict(df.dtypes)
    missing_columns = [name for name in column_types if name not in actual_types]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks required columns: {', '.join(missing_columns)}"
        )
    converted_columns = {}
    for name, data_type in column_types.items():
        if actual_types[name] != data_type:
            converted_columns[name] = parse_as(col(name).cast("string"), data_type)
        elif data_type == "double":
            converted_columns[name] = finite(col(name))
    if ROW_NO in column_types:
        converted_columns[ROW_NO] = validate_row_no(df, source_name)
    extra_columns = (
        [name for name in actual_types if name not in column_types]
        if keep_extra
        else []
    )
    return df.selectExpr(*map(quoted, [*column_types, *extra_columns])).withColumns(
        converted_columns
    )


def validate_row_no(df: DataFrame, source_name: str) -> Column:
    """Return ``row_no`` as a bigint. Row ordering depends on it, so an invalid value fails the job."""
    data_type = dict(df.dtypes).get(ROW_NO, "nothing")
    if not data_type.endswith(("int", "string", "double")):
        raise ValueError(
            f"The {ROW_NO} of {source_name} must be a whole number, not {data_type}."
        )
    raw_row_no = col(ROW_NO)
    parsed_row_no = (
        raw_row_no
        if data_type == "bigint"
        else parse_as(raw_row_no.cast("string"), "bigint")
    )
    return coalesce(
        parsed_row_no, raise_error(f"{source_name} has a {ROW_NO} that cannot be read.")
    )


def find_stored_clean_path(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> str | None:
    """Return the clean table's path if ``data_dir`` contains it but not the raw table, else None."""
    if table.clean_name is None:
        return None
    paths = list_paths(spark, data_dir, f"{{{table.name},{table.clean_name}}}.parquet")
    has_only_clean = len(paths) == 1 and paths[0].endswith(
        f"/{table.clean_name}.parquet"
    )
    return paths[0] if has_only_clean else None


def load(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    where: Column | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Read ``data_dir/NAME.parquet`` with its declared schema, plus other columns if ``keep_extra``.

    ``data_dir`` may also be the output directory of the cleaning job. The clean table is then read
    instead of the raw one, so any report can run on either.

    A filter on a double column cannot be pushed down to the scan once non-finite values have been
    replaced with null. A predicate passed as ``where`` is also applied to the stored values to
    allow pushdown, so it must not rely on a null to match a row.
    """

    def read_source() -> DataFrame:
        path = (
            find_stored_clean_path(spark, data_dir, table)
            or f"{data_dir}/{table.name}.parquet"
        )
        return normalize_columns(read_table(spark, path))

    source_df = get_or_compute(("stored", data_dir, table.name), read_source)
    if where is None:
        cache_key = ("conformed", data_dir, table.name, keep_extra)
        return get_or_compute(
            cache_key,
            lambda: conform_to_schema(source_df, table.columns, table.name, keep_extra),
        )
    if table.columns.items() <= set(source_df.dtypes):
        source_df = source_df.where(where)
    return conform_to_schema(source_df, table.columns, table.name, keep_extra).where(
        where
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as job metrics, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
