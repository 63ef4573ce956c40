"""Text formats at the edge: delimited lines, number matrices, story folders, frame-parser
lines, RSS XML and LIBSVM.

Every reader declares its output schema and keeps bad input as data: delimited
lines that do not fit the schema come back in a rejects DataFrame (or raise with
``strict=True``), so a single bad line never fails a job silently or loudly by
accident.
"""

from __future__ import annotations

import fnmatch
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.news import decode_references, parse_feed_date
from tessera.functions.text import trim_space
from tessera.sources.tables import FRAMES_TYPE


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the files under ``path``."""
    return spark.read.text(path)


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "::",
                   extra: str = "reject", strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Positional fields split on a literal ``sep``; no header and no quoting, so a
    quote character is data.  Fields are trimmed of surrounding blanks before casting.

    Returns ``(rows, rejects)``.  A line is rejected when it has fewer fields than the
    schema, more (unless ``extra='ignore'``), or a non-empty field that does not cast.
    With ``strict``, any reject raises instead.
    """
    fields = _schema(schema).fields
    lines = scan_text(spark, path)
    parts = lines.select("value", F.split("value", re.escape(sep), -1).alias("_f"))
    n = len(fields)
    cols, bad = [], []
    for i, field in enumerate(fields):
        raw = F.btrim(F.get(F.col("_f"), i), F.lit(" \t"))
        if field.dataType.simpleString() == "string":
            typed = F.get(F.col("_f"), i)
        elif field.dataType.simpleString() in ("int", "bigint"):
            # Large integers keep every digit; "3.0" is 3, but fractions and overflow are bad.
            exact = raw.try_cast("decimal(38,10)")
            typed = F.when(exact == F.floor(exact), exact.try_cast(field.dataType))
            bad.append(raw.isNotNull() & (raw != "") & typed.isNull())
        else:
            typed = raw.try_cast(field.dataType)
            bad.append(raw.isNotNull() & (raw != "") & typed.isNull())
        cols.append(typed.alias(field.name))
    count = F.size("_f")
    wrong_count = (count < n) if extra == "ignore" else (count != n)
    reason = F.when(wrong_count, "field_count")
    if bad:
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        reason = reason.when(any_bad, "bad_number")
    checked = parts.select("value", "_f", reason.alias("_reason"))
    rows = checked.where(F.col("_reason").isNull()).select(*cols)
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        F.col("value").alias("line"), F.col("_reason").alias("reason"))
    if strict:
        first = rejects.limit(1).collect()
        if first:
            raise ValueError(f"bad line ({first[0].reason}): {first[0].line[:200]}")
    return rows, rejects


def scan_matrix(spark: SparkSession, path: str, id_col: str = "item_id",
                features_col: str = "features") -> DataFrame:
    """Space-separated numbers of any width per line; the first is the row id
    (a float id such as ``12.0`` becomes the integer key 12)."""
    cells = F.split(F.btrim(F.col("value"), F.lit(" \t")), r"[ \t]+", -1)
    return (scan_text(spark, path).where(F.btrim("value", F.lit(" \t")) != "")
            .select(cells.alias("_c"))
            .select(F.get("_c", 0).try_cast("decimal(38,10)").try_cast("bigint").alias(id_col),
                    F.transform(F.slice("_c", 2, F.greatest(F.size("_c") - 1, F.lit(0))),
                                lambda x: x.try_cast("double")).alias(features_col)))


def _hidden_files(folder: str, glob: str) -> list[str]:
    """Paths of files in ``folder`` whose names Spark's file sources skip (a leading
    '_' or '.'), listed through pyarrow's file systems (local, HDFS, object stores).  A folder
    that pyarrow cannot open raises, so that no story is left out unnoticed."""
    from pyarrow import fs as pafs

    try:
        filesystem, base = pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder)
        infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=False))
    except (OSError, ValueError) as error:
        raise ValueError(f"{folder}: hidden files cannot be listed; pass include_hidden=False to do without them") from error
    return [i.path for i in infos
            if i.type == pafs.FileType.File and i.base_name[:1] in ("_", ".")
            and fnmatch.fnmatch(i.base_name, glob)]


def _read_files_in_tasks(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """(file_name, content) of the given files, read inside tasks."""
    uri = folder if "://" in folder else "file://" + folder

    def read(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        filesystem = pafs.FileSystem.from_uri(uri)[0]
        for batch in batches:
            contents = []
            for path in batch["path"]:
                with filesystem.open_input_stream(path) as handle:
                    contents.append(handle.read().decode("utf-8", errors="replace"))
            yield pd.DataFrame({"file_name": [p.rsplit("/", 1)[-1] for p in batch["path"]],
                                "content": contents})

    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    return listed.mapInPandas(read, "file_name string, content string")


def scan_story_folder(spark: SparkSession, folder: str, glob: str = "*.txt",
                      include_hidden: bool = True) -> DataFrame:
    """One row per story file: ``file_name`` (base name) and the whole ``content``.
    The result has the ``story_files`` layout, ready for ``parse_story_files``.

    Spark's file sources skip names starting with '_' or '.', which random story
    names can have; with ``include_hidden`` those few files are read in tasks."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=glob).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
    if not include_hidden:
        return files
    hidden = _hidden_files(folder, glob)
    if not hidden:
        return files
    return files.unionByName(_read_files_in_tasks(spark, folder, hidden))


def scan_frame_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Frame-parser output: one JSON object with a ``frames`` list per line, lines
    numbered from 1 within each file.  The result has the ``frame_parses`` layout;
    lines that are not valid JSON give null frames."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=glob).select(
        "value", "_metadata.file_name")
    lines = files.select("file_name", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"))
    parsed = F.from_json("line", f"frames {FRAMES_TYPE}", {"mode": "PERMISSIVE"})
    return (lines.where(F.btrim("line", F.lit(" \t\r")) != "")
                 .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                         parsed["frames"].alias("frames")))


CDATA_OR_COMMENT = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->"
RSS_SCHEMA = "channel struct<title: string>"


def feed_item_markup(xml: Column) -> Column:
    """The inner mark-up of every intact item of an RSS document, in order.

    Items are found by their tags alone, so damage elsewhere in the document costs no item.
    Comments go first, and CDATA is escaped, so neither can look like an item.  An item that
    lacks its end tag ends where the next one starts; the last item must be complete."""
    def escaped(piece: Column) -> Column:
        inside = F.split(piece, r"\]\]>", 2)
        text = inside[0]
        for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(char), F.lit(entity))
        return F.concat(text, F.coalesce(F.get(inside, F.lit(1)), F.lit("")))

    pieces = F.split(F.regexp_replace(xml, CDATA_OR_COMMENT, "$1"), r"<!\[CDATA\[", -1)
    plain = F.array_join(F.transform(pieces, lambda piece, i: F.when(i == 0, piece).otherwise(escaped(piece))), "")
    items = F.split(plain, r"<item(?:\s[^>]*)?>", -1)
    intact = F.filter(items, lambda item, i: (i > 0) & (item.rlike(r"</item\s*>") | (i < F.size(items) - 1)))
    return F.transform(intact, lambda item: F.split(item, r"</item\s*>", 2)[0])


def scan_feed_xml(feeds: DataFrame, xml_col: str = "xml", limit: int = 100) -> DataFrame:
    """Items of fetched RSS documents: position (from 1), title, link and parsed date of
    at most ``limit`` items per feed; the other columns of ``feeds`` are kept.

    Documents need not be well-formed: every intact item is read (see
    :func:`damaged_feeds` for the damage).  Values are trimmed, and null where an item has no
    such element or an empty one."""
    def value(name: str) -> Column:
        text = trim_space(decode_references(F.regexp_extract("_item", rf"<{name}(?:\s[^>]*)?>([^<]*)</{name}\s*>", 1)))
        return F.when(text != "", text)

    kept = [c for c in feeds.columns if c != xml_col]
    items = feeds.select(*kept, F.posexplode(F.slice(feed_item_markup(F.col(xml_col)), 1, limit)).alias("_pos", "_item"))
    found = items.select(*kept, (F.col("_pos") + 1).cast("int").alias("pos"), value("title").alias("title"),
                         value("link").alias("url"), value("pubDate").alias("published"))
    return found.withColumn("published_ts", parse_feed_date("published"))


def damaged_feeds(feeds: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Feeds whose document is missing or damaged, with the reason: not_fetched, no_feed (some
    other document), cut_off or malformed.  Their intact items are still read."""
    xml = F.col(xml_col)
    parsed = F.from_xml(xml_col, RSS_SCHEMA, {"mode": "PERMISSIVE"})
    reason = (F.when(xml.isNull(), "not_fetched").when(~xml.rlike(r"<(rss|channel)[\s>]"), "no_feed")
              .when(~xml.rlike(r"</(rss|channel)\s*>\s*\z"), "cut_off").when(parsed["channel"].isNull(), "malformed"))
    return feeds.withColumn("reason", reason).where(F.col("reason").isNotNull())


def write_document_lines(df: DataFrame, path: str, keys=("doc_id", "sent_no"),
                         fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Save per-document lines (sentences or extractions) as one table keyed by
    ``keys``, clustered by document.  With ``mode='overwrite'`` a re-run replaces
    the earlier output instead of adding to it."""
    df.repartition(*[F.col(keys[0])]).sortWithinPartitions(*keys) \
      .write.mode(mode).format(fmt).save(path)
