"""Source tables: operational system extracts, archived site files and job run history."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]

SOURCE_SCHEMAS = {
    "drop_files": "file_path string, landed_at timestamp_ntz, content string",
    "patients": (
        "patient_id bigint, extract_date date, first_name string, last_name string, "
        "email string, address string, city string, state string, zip_code string"
    ),
    "visits": (
        "visit_id bigint, extract_date date, visit_ts timestamp_ntz, site_id bigint, "
        "patient_id bigint, doctor_id bigint, procedure_id bigint, charge decimal(18,2)"
    ),
    "procedure_list": (
        "procedure_id bigint, extract_date date, procedure_name string, procedure_desc string, "
        "charge decimal(19,4)"
    ),
    "sites": "site_id bigint, city string",
    "clinics": (
        "clinic_id bigint, extract_date date, clinic_name string, city string, state string, "
        "zip_code string"
    ),
    "doctors": (
        "doctor_id bigint, extract_date date, first_name string, last_name string, email string, "
        "city string, state string, zip_code string"
    ),
    "shifts": "shift_id bigint, extract_date date, shift_start string, shift_end string",
    "doctor_shifts": (
        "doctor_shift_id bigint, extract_date date, shift_date timestamp_ntz, clinic_id bigint, "
        "shift_id bigint, doctor_id bigint"
    ),
    "etl_jobs": "job_id string, job_name string",
    "job_steps": (
        "job_id string, step_name string, run_date int, run_time int, run_duration int, "
        "run_status int"
    ),
    "etl_log": (
        "log_id bigint, logged_at timestamp_ntz, job_id string, etl_action string, message string"
    ),
}

# Schemas of the patient system's operational tables. The extracts are dated snapshots of these.
OPERATIONAL_SCHEMAS = {
    name: SOURCE_SCHEMAS[name].replace("extract_date date, ", "")
    for name in ("patients", "visits")
}


class Sources(Mapping[str, DataFrame]):
    """Source tables loaded from a folder containing one ``<name>.parquet`` per table.

    Jobs accept any mapping of these names to DataFrames, so tables can also come from a
    catalog or a database. Each table is loaded lazily on first access.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
            df = self._spark.read.schema(schema).parquet(
                f"{self.folder}/{name}.parquet"
            )
            # Restore the column order: for date-partitioned tables, Spark puts the date last.
            self._opened[name] = (
                df if df.columns == schema.names else df.select(schema.names)
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)
