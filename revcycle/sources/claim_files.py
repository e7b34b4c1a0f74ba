"""Ingestion of landed claim files.

Each file is read by its own header: names are trimmed and lower-cased, then
matched to the claim layout by name, never by position. A file lacking a
required column is rejected and reported while the others still load; every
row carries the name of the file it came from.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import conform as cf
from . import versioned
from .plain_text import BROKEN, read_fields
from .warehouse import Warehouse

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("rows", T.LongType()),
        T.StructField("missing_columns", T.StringType()),
    ]
)


@dataclass
class ClaimIngest:
    rows: DataFrame | None
    accepted: dict[str, DataFrame]
    rejected: dict[str, list[str]]

    def status(self, spark: SparkSession, counts: Mapping[str, int] | None = None) -> DataFrame:
        counts = counts or {}
        data = [(f, True, counts.get(f), None) for f in self.accepted]
        data += [(f, False, None, ",".join(m)) for f, m in self.rejected.items()]
        return spark.createDataFrame(data, STATUS_SCHEMA)


def ingest_claim_files(files: Mapping[str, Callable[[], DataFrame]]) -> ClaimIngest:
    """Normalize, check and append claim files; ``files`` maps file name to reader."""
    accepted, rejected = {}, {}
    for name, read in files.items():
        try:
            df = cf.normalize_headers(read())
        except Exception as exc:  # one unreadable file doesn't stop the others
            rejected[name] = [f"unreadable: {exc}"]
            continue
        missing = cf.missing_columns(df, schemas.CLAIM_REQUIRED)
        if missing:
            rejected[name] = missing
            continue
        accepted[name] = cf.conform(df, schemas.CLAIM_COLUMNS, keep_extra=True).withColumn(
            "source_file", F.lit(name)
        )
    rows = cf.union_sources(list(accepted.values())) if accepted else None
    return ClaimIngest(rows, accepted, rejected)


TEXT_FILE_STATUS = "source_file string, accepted boolean, rows bigint, quarantined bigint, reason string"


def typed_claim_fields(fields: DataFrame) -> DataFrame:
    """Claim text on the declared layout, other columns after it.

    ``BROKEN`` keeps or gets the record of a row that can't be read as it stands: with too many or
    too few fields, or with text where a number belongs.
    """
    names = [c for c in fields.columns if c != BROKEN]
    numbers = {n: t for n, t in schemas.CLAIM_COLUMNS if n in names and not isinstance(t, T.StringType)}
    wrong = F.lit(False)
    for name, kind in numbers.items():
        wrong |= F.col(name).isNotNull() & F.col(name).try_cast(kind).isNull()
    record = F.coalesce(F.col(BROKEN), F.when(wrong, F.to_csv(F.struct(*names))))
    typed = fields.withColumn(BROKEN, record).withColumns({n: F.col(n).try_cast(t) for n, t in numbers.items()})
    return cf.conform(typed, schemas.CLAIM_COLUMNS, keep_extra=True)


def land_claim_text(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Land every ``*.csv`` file (or folder of part files) of ``folder`` that holds claims; return all their rows.

    A file is accepted if its header, trimmed and in lower case, has the required columns. Each
    accepted file becomes its own extracted table. Its broken rows go to ``claim_rows_quarantined``.
    ``claim_text_status`` says what became of each file; one that can't be read stops no other.
    """
    status, landed, quarantined = [], [], []
    for file in (n for n in versioned.list_entries(spark, folder) if n.lower().endswith(".csv")):
        table = f"{file[:-4]}_text_extracted"
        try:
            fields = cf.normalize_headers(read_fields(spark, f"{folder.rstrip('/')}/{file}", broken=True))
            if missing := cf.missing_columns(fields, schemas.CLAIM_REQUIRED):
                status.append((file, False, None, None, f"no column {', '.join(missing)}"))
                continue
            rows = typed_claim_fields(fields).withColumn("source_file", F.lit(file))
            counts = Observation(f"claims_{len(status)}")
            good = F.col(BROKEN).isNull()
            seen = rows.observe(counts, F.count_if(good).alias("rows"), F.count_if(~good).alias("broken"))
            wh.write(table, seen.where(good).drop(BROKEN))
        except Exception as exc:  # reported, and the other files still load
            status.append((file, False, None, None, f"unreadable: {exc}"))
            continue
        landed.append(wh.read(table))
        if counts.get["broken"]:
            quarantined.append(rows.where(~good).select("source_file", F.col(BROKEN).alias("record")))
        status.append((file, True, counts.get["rows"], counts.get["broken"], None))
    wh.write("claim_text_status", spark.createDataFrame(status, TEXT_FILE_STATUS))
    none = spark.createDataFrame([], "source_file string, record string")
    wh.write("claim_rows_quarantined", cf.union_sources(quarantined or [none]))
    if not landed:
        return spark.createDataFrame([], schemas.struct_of(schemas.CLAIM_COLUMNS).add("source_file", "string"))
    return cf.union_sources(landed)
