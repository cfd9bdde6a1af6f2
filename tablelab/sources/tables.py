"""Declared schemas of the ten domain tables and readers that apply them.

Reading with a declared schema (never inference) keeps types stable from run to run and lets
Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DATE, _B = T.TimestampType(), T.DateType(), T.BooleanType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("category", _S), ("unit", _S),
        ("price", MONEY), ("discontinued", _B),
    ),
    "employees": _schema(
        ("employee_id", _L), ("first_name", _S), ("last_name", _S), ("title", _S),
        ("hire_date", _DATE), ("reports_to", _L),
    ),
    "order_headers": _schema(
        ("order_id", _L), ("customer_code", _S), ("employee_id", _L), ("order_date", _TS),
        ("shipped_date", _TS), ("ship_country", _S), ("freight", _D),
    ),
    "order_details": _schema(
        ("order_detail_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("recorded_at", _TS),
    ),
    "passengers": _schema(
        ("passenger_id", _L), ("survived", _I), ("pclass", _I), ("name", _S), ("sex", _S),
        ("age", _D), ("sib_sp", _I), ("parch", _I), ("ticket", _S), ("fare", _D),
        ("cabin", _S), ("embarked", _S),
    ),
    "restaurant_bills": _schema(
        ("bill_id", _L), ("total_bill", _D), ("tip", _D), ("payer_sex", _S), ("smoker", _S),
        ("weekday", _S), ("meal", _S), ("party_size", _I),
    ),
    "flowers": _schema(
        ("flower_id", _L), ("sepal_length", _D), ("sepal_width", _D), ("petal_length", _D),
        ("petal_width", _D), ("species", _S),
    ),
    "housing_blocks": _schema(
        ("block_id", _L), ("med_inc", _D), ("house_age", _D), ("ave_rooms", _D),
        ("ave_bedrms", _D), ("population", _D), ("ave_occup", _D), ("latitude", _D),
        ("longitude", _D), ("med_house_val", _D),
    ),
    "students": _schema(
        ("student_id", _L), ("age", _I), ("gender", _I), ("ethnicity", _I),
        ("parental_education", _I), ("study_time_weekly", _D), ("absences", _I),
        ("tutoring", _I), ("parental_support", _I), ("extracurricular", _I), ("sports", _I),
        ("music", _I), ("volunteering", _I), ("grade_class", _I),
    ),
    "daily_quotes": _schema(
        ("symbol", _S), ("quote_date", _DATE), ("open_usd", _D), ("high_usd", _D),
        ("low_usd", _D), ("close_usd", _D), ("volume", _D), ("loaded_at", _TS),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header row.

    Blank cells become null.  The schema is the declared one of ``name`` (or ``schema``); only
    when neither is given are the types inferred, which costs an extra pass over the files.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
    declared = schema if schema is not None else (SCHEMAS[name] if name else None)
    if declared is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(declared).csv(path)
