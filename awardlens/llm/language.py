"""Language identification by compression.

Each language gets a zstandard dictionary of raw text. A text is compressed with every dictionary, and the
language whose dictionary makes it smallest is chosen: what recurs in that language costs few bytes. When
the runner-up is nearly as small the choice is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.llm.common import read_table

# Bound of the sample a dictionary is made of: texts per language, and characters of each.
SAMPLE_TEXTS = 128
SAMPLE_CHARACTERS = 4000
# A choice is accepted if the runner-up is larger by this part of the smallest size.
LEAST_MARGIN = 0.01

UNKNOWN = "und"
_OTHERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The text's words in lower case: layout, digits and symbols say nothing about its language."""
    return _OTHERS.sub(" ", text.lower()).encode("utf-8", "replace")


def sample_languages(
    labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", texts: int = SAMPLE_TEXTS
) -> dict[str, bytes]:
    """Raw dictionary content for each language, the most frequent language first.

    At most ``texts`` different texts of a language are used, chosen by the hash of their content, and of a longer text
    a stretch whose place the hash chooses. Copies count once, so a text with many copies neither fills a dictionary nor
    keeps others out. Rows without text or language are ignored; an empty table gives no languages.
    """
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull()).select(
        F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("_order")
    )
    found = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("_order").alias("different")).collect()
    counts = {r["lang"]: r["n"] for r in found}
    if not counts:
        return {}
    # Only hashes in the lowest part of their range can be among the first: about 4 x texts different texts a language.
    part = F.lit(None).cast("double")
    for r in found:
        part = F.when(F.col("lang") == r["lang"], F.lit(min(1.0, 4 * texts / r["different"]))).otherwise(part)
    start = F.pmod(F.xxhash64("_order"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARACTERS + 1)).cast("int") + 1
    first = (
        rows.where(F.col("_order") / F.lit(2.0**64) + 0.5 <= part)
        .select("lang", "_order", F.substring(F.col("text"), start, F.lit(SAMPLE_CHARACTERS)).alias("text"))
        .groupBy("lang", "_order")
        .agg(F.min("text").alias("text"))
        .withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_order")))
        .where(F.col("_rank") <= texts)
        .collect()
    )
    content = {lang: b"" for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}
    for r in sorted(first, key=lambda r: r["_order"]):
        content[r["lang"]] += letters(r["text"]) + b"\n"
    return content


def _identifier(content: dict[str, bytes], least_margin: float) -> callable:
    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = list(content)
        compressors = [
            zstandard.ZstdCompressor(
                level=3,
                write_content_size=False,
                write_checksum=False,
                write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(content[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for lang in langs
        ]
        for dictionary in compressors:
            dictionary.compress(b"")
        for batch in batches:
            found, scores, accepted = [], [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                if not langs or text is None or not any(map(str.isalpha, text)):
                    found.append(UNKNOWN), scores.append(0.0), accepted.append(False)
                    continue
                data = letters(text)
                sizes = np.array([len(c.compress(data)) for c in compressors], dtype="float64")
                best = int(sizes.argmin())
                # A byte more is eight bits less likely: the sizes as posterior odds of the languages.
                scores.append(float(1 / np.exp2(np.maximum(-1000, 8 * (sizes[best] - sizes))).sum()))
                others = np.delete(sizes, best)
                accepted.append(not len(others) or bool(others.min() - sizes[best] >= least_margin * sizes[best]))
                found.append(langs[best])
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            columns += [pa.array(found, "string"), pa.array(scores, "float64"), pa.array(accepted, "bool")]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "lang_pred", "score", "accepted"])

    return identify


def identify_languages(
    docs: DataFrame,
    content: dict[str, bytes],
    keep: list[str],
    text_column: str = "text",
    least_margin: float = LEAST_MARGIN,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    The whole text decides. ``lang_pred`` is the closest language even when it is not accepted, and ``und``
    with score 0 if the text is NULL or has no letter, or if no language was learnt. Of languages that tie,
    the one first in ``content`` is chosen.
    """
    rows = docs.select(*keep, F.col(text_column).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(
        _identifier(content, least_margin), f"{schema}, lang_pred string, score double, accepted boolean"
    )


def fold(column: str, folds: int) -> Column:
    """Fold of a row, 0 to ``folds`` - 1: the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every stored document, learnt from three quarters of them; the rest are held out."""
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify_languages(docs, sample_languages(docs.where("NOT held_out")), ["doc_id", "held_out"])
