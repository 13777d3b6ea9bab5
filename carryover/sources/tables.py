"""Source extracts with explicit schemas.

Each source table is read with a fixed ``StructType`` so that identifiers
stay ``bigint`` (never floats), money stays ``decimal(18,2)`` and times stay
``timestamp_ntz``. A reader never infers types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()
TS, D = T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Expected columns and types of every source extract, in stored order.
SCHEMAS: dict[str, T.StructType] = {
    "employer": _schema(
        ("customer_id", L), ("abn", L), ("acn", L), ("trading_name", S),
        ("wsr_type_code", S), ("employer_type_code", S),
        ("first_employed_workers_date", TS), ("employer_status_code", S),
        ("employer_reason_code", S), ("owner_perform_tradework", S),
        ("employment_start_date", TS), ("address_id", L), ("postal_address_id", L),
        ("email_address", S), ("telephone1_no", S), ("mobile_phone_no", S),
    ),
    "worker": _schema(
        ("customer_id", L), ("person_id", L), ("first_name", S), ("surname", S),
        ("date_of_birth", TS), ("language_code", S), ("title_code", S),
        ("gender_code", S), ("union_delegate_code", S), ("worker_status_id", I),
        ("address_id", L), ("postal_address_id", L), ("email_address", S),
        ("telephone1_no", S), ("telephone2_no", S), ("mobile_phone_no", S),
    ),
    "address": _schema(
        ("address_id", L), ("street", S), ("street2", S), ("suburb", S),
        ("state", S), ("postcode", S), ("country_code", S),
    ),
    "employment_period": _schema(
        ("employment_period_id", L), ("worker_id", L), ("employer_id", L),
        ("effective_from_date", TS), ("effective_to_date", TS),
    ),
    "service": _schema(
        ("service_id", L), ("wsr_id", L), ("worker", L), ("period_end", I),
        ("days_worked", L), ("wages", MONEY), ("created_when", TS),
    ),
    "wsr": _schema(
        ("wsr_id", L), ("employer_id", L), ("date_received", TS),
        ("event_type_code", S), ("employer_days", L), ("employer_total_wages", MONEY),
        ("period_start", I), ("period_end", I), ("contribution_amount", MONEY),
    ),
    "invoice_line": _schema(
        ("invoice_detail_id", L), ("invoice_id", L), ("customer_id", L),
        ("wsr_period", I), ("payment_due_date", TS), ("wsr_id", L),
        ("amount", MONEY), ("status_code", S),
    ),
    "adjustment": _schema(
        ("adjustment_id", L), ("employer_id", L), ("wsr_id", L),
        ("statutory_interest", MONEY),
    ),
    "visit_member": _schema(
        ("field_officer_visit_id", L), ("customer_id", L), ("assigned_to", S),
        ("visit_created_when", TS), ("created_when", TS),
    ),
    "staff": _schema(
        ("userid", S), ("user_name", S), ("is_active", S), ("job_title", S),
        ("mobile_phone_no", S),
    ),
    "code": _schema(
        ("code_set_id", I), ("code_set_name", S), ("value", S), ("description", S),
    ),
    "registry": _schema(
        ("australian_business_number", S), ("abn_registration_date_of_effect", D),
        ("abn_status", S), ("main_industry_class", S), ("main_industry_class_code", L),
    ),
}

SOURCE_TABLES = list(SCHEMAS)

# Primary keys of the source extracts (None: the table has no single key).
KEYS = {
    "employer": "customer_id",
    "worker": "customer_id",
    "address": "address_id",
    "employment_period": "employment_period_id",
    "service": "service_id",
    "wsr": "wsr_id",
    "invoice_line": "invoice_detail_id",
    "adjustment": "adjustment_id",
    "staff": "userid",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one extract under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Sources:
    """Lazy, memoised access to the extracts under one folder.

    ``Sources(spark, base).employer`` reads ``employer`` once per instance;
    repeated use in one plan shares the same relation so Catalyst can reuse
    exchanges.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.base, name)
        return self._cache[name]

    def replace(self, name: str, df: DataFrame) -> Sources:
        """The same extracts with ``df`` in place of one of them."""
        other = Sources(self.spark, self.base)
        other._cache = self._cache | {name: df}
        return other

    def exists(self, name: str) -> bool:
        """Whether the extract is stored, asked of the file system its path belongs to."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(self.base, name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def stored(self, name: str) -> DataFrame:
        """The extract with the columns its files hold, for profiles and catalogs; loads use the declared schema."""
        key = f"stored {name}"
        if key not in self._cache:
            self._cache[key] = self.spark.read.parquet(table_path(self.base, name))
        return self._cache[key]

    def read_any(self, name: str) -> DataFrame:
        """Read a table that may have no declared schema (stored schema)."""
        if name in SCHEMAS:
            return self[name]
        return self.spark.read.parquet(table_path(self.base, name))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack same-shaped frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def typed_null(dtype: T.DataType | str) -> Column:
    return F.lit(None).cast(dtype)
