"""CSV and JSON files in the dialect the landing and export steps use.

Titles are free text: commas, doubled quotes, newlines, backslashes, outer
spaces, emoji and the literal text ``NA``. The CSV options below keep all of
them byte for byte: quotes are escaped by doubling, records may span lines,
white space is never trimmed, and only an unquoted empty field means null.
Clean exports start with a UTF-8 byte-order mark so that spreadsheet tools
read accents correctly; Spark's reader skips it.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# On write an empty string is quoted (""), a null is an empty field. On read no null
# marker is set, so only an unquoted empty field is null and "" stays an empty string.
WRITE_ONLY = {"quoteAll": "false", "lineSep": "\n", "emptyValue": '""'}
READ_ONLY = {"mode": "FAILFAST", "emptyValue": "", "nullValue": None}
# Records may span lines, so a file can't be split: one task reads it whole. A file of so many video rows has about 50 MB.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", bom: bool = False) -> None:
    """Write ``df`` as header CSV in its column order; ``bom`` prefixes a byte-order mark.

    The mark goes in front of the first header name, so every part file
    starts with it. No part file has more than :data:`ROWS_PER_FILE` rows.
    """
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode(mode).options(**CSV_OPTIONS, **WRITE_ONLY, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV with an explicit schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, **READ_ONLY).csv(path)


def read_landed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read landed rows with an explicit schema, as Parquet or CSV."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Line-delimited JSON with nulls written out rather than dropped."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str,
              multi_line: bool = False) -> DataFrame:
    """Read landed JSON with an explicit schema: line-delimited records, or whole
    documents (a single object, an array of objects, or an envelope) with ``multi_line``."""
    return spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)


# Column names of legacy CSV extracts (camelCase API names and Spanish derived names), mapped to this library's names.
VIDEO_CSV_NAMES = {"timestamp": "extracted_at", "channelTitle": "channel_title", "id": "video_id",
                   "publishedAt": "published_at", "viewCount": "view_count", "likeCount": "like_count",
                   "commentCount": "comment_count", "hora": "publish_hour", "dia_semana": "publish_weekday",
                   "nombre_dia": "weekday_name", "tipo_video": "performance_class"}
CHANNEL_CSV_NAMES = {"timestamp_canal": "extracted_at", "title": "channel_title",
                     "subscriberCount": "subscriber_count", "videoCount": "video_count",
                     "viewCount": "view_count"}


def canonical_names(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; others are kept as they are."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def first_lines(spark: SparkSession, files: list[str]) -> list[str | None]:
    """The first line of each text file that is not empty, null without one; nothing after it is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first(file: str) -> str | None:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream, codec = path.getFileSystem(conf).open(path), codecs.getCodec(path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, CSV_OPTIONS["encoding"]))
        try:
            line = reader.readLine()
            while line == "":
                line = reader.readLine()
            return line
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:  # on an object store most of the time is waiting
        return list(pool.map(first, files))


def read_named_csv(spark: SparkSession, path: str, names: dict[str, str], schema: T.StructType) -> DataFrame:
    """Read CSV files by the names in their first line, whatever their column order.

    ``names`` maps header names to those of ``schema``; a header may use either. ``source_file`` is the
    file that each row came from, relative to ``path`` (its name alone if ``path`` is no folder). Empty
    text and null both read as null. Every file must have all columns but ``source_file``.
    """
    wanted = [f for f in schema.fields if f.name != "source_file"]
    columns = [f"c{i}" for i in range(len(wanted))]
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    # Paths come percent-encoded; a plus sign stands for itself there.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = re.sub(r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/") + "/"
    below = F.instr(decoded, F.lit(folder))
    file_name = F.when(below > 0, F.substring(decoded, below + len(folder), F.length(decoded))).otherwise(F.substring_index(decoded, "/", -1))
    rows = (spark.read.schema(text).options(**CSV_OPTIONS | READ_ONLY | {"header": "false", "recursiveFileLookup": "true"}).csv(path)
            .select(F.array(*columns).alias("values"), file_name.alias("source_file"), F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/")).alias("file")))
    plain = F.transform("values", lambda v: F.ltrim(v, F.lit(BOM)))
    renamed = F.transform(plain, lambda v: F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), v), v))
    is_header = F.array_sort(renamed) == F.array(*[F.lit(n) for n in sorted(f.name for f in wanted)])
    # The headers are known before the rows are read: one pass over the files is enough, and rows stay where they are.
    files, known = rows.inputFiles(), []
    for file, line in zip(files, first_lines(spark, files)):
        header = [names.get(v, v) for v in (v.strip('"') for v in (line or "").lstrip(BOM).split(","))]
        if sorted(header) == sorted(f.name for f in wanted):
            # Local paths come with one slash or three.
            known.append((file.replace(":///", ":/"), [header.index(f.name) for f in wanted]))
    table = pa.Table.from_pylist([{"file": file, "places": at} for file, at in known], pa.schema({"file": pa.string(), "places": pa.list_(pa.int32())}))
    places = F.broadcast(spark.createDataFrame(table))
    found = rows.where(~F.coalesce(is_header, F.lit(False))).join(places, "file", "left")
    found = found.withColumn("places", F.coalesce("places", F.raise_error(F.concat(F.lit("no known header in "), "source_file")).cast("array<int>")))
    value = {f.name: F.nullif(F.get("values", F.get("places", F.lit(i))), F.lit("")).cast(f.dataType) for i, f in enumerate(wanted)}
    return found.select(*[value.get(f.name, F.col(f.name)).alias(f.name) for f in schema.fields])
