"""Quality rules whose limits follow the data of each language and source.

Every document is measured over its whole text. Mergeable quantile sketches of the
measures, one set per language and source, give each group its own limits: a document
fails when a measure lies further outside the group's middle half than ``WIDTH`` times
that half's width plus a margin. The margin comes from the tail of the merged sketches of the
language: it reaches to the first wide gap among the tail quantiles, where ordinary texts end and
others begin. Groups too small to judge by themselves use the middle half of their language.

Null or empty texts have no words and fail. Null languages and sources form groups of
their own. Repeated rows are judged alike. An empty table gives an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.tables import unused_name
from cellscope.sinks.writers import written
from cellscope.llm.textscan import SPACE, prefix_hash, repeated, running_count, span_hash, mix, text_runs

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_GROUP = 200
WIDTH = 3.0

MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_lines": "long",
    "n_capitals": "long",
}

#: Share of the texts of a language among which the gap between ordinary and other texts is looked for.
TAIL, TAIL_STEPS = 0.2, 40
#: A gap is wide if it has at least this share of the widest one's width.
WIDE = 0.25

#: Rate judged: its definition over the measures, and whether low values fail too.
RATES = {
    "symbol_rate": ("n_symbols / word_chars", False),
    "dup_line_rate": ("n_dup_lines / n_lines", False),
    "repeat_word_rate": ("n_repeat_words / n_words", False),
    "capital_rate": ("n_capitals / word_chars", False),
    "word_length": ("word_chars / n_words", True),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True


def _measure_run(run) -> list[np.ndarray]:
    bounds = run.offsets
    per_text = lambda flags: np.diff(running_count(flags)[bounds])
    in_word = ~SPACE[run.data]
    start, end, row = run.words()
    n_words = np.bincount(row, minlength=run.rows)

    word = run.hashes(start, end)
    at = np.arange(max(0, len(word) - WINDOW_WORDS + 1))
    at = at[row[at] == row[at + WINDOW_WORDS - 1]]
    # The row in the key keeps windows of different texts apart.
    window = mix(span_hash(prefix_hash(word), at, at + WINDOW_WORDS)) ^ mix(row[at].astype(np.uint64) + np.uint64(1))
    found = at[repeated(window)]
    cover = np.zeros(len(word) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + WINDOW_WORDS, -1)
    n_repeat = np.bincount(row[np.cumsum(cover[:-1]) > 0], minlength=run.rows)

    start, end, row = run.lines()
    words_before = running_count(in_word)
    filled = words_before[end] > words_before[start]
    start, end, filled_row = start[filled], end[filled], row[filled]
    line = run.hashes(start, end) ^ mix(filled_row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(line, return_index=True)
    n_dup = np.bincount(filled_row, minlength=run.rows) - np.bincount(filled_row[first], minlength=run.rows)

    continuation = (run.data & 0xC0) == 0x80
    return [
        n_words,
        per_text(in_word & ~continuation),
        per_text(_SYMBOL[run.data]),
        n_dup,
        n_repeat,
        np.bincount(filled_row, minlength=run.rows),
        per_text(_CAPITAL[run.data]),
    ]


def measure_texts(texts: pa.Array) -> pa.Array:
    """One struct of ``MEASURES`` for each text."""
    parts = [_measure_run(run) for run in text_runs(texts)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))


def measures(text: Column) -> Column:
    """Struct of whole-text measures: words and their characters, symbols, repeated lines and
    words inside repeated five-word windows, lines with a word, capitals."""
    return F.arrow_udf(measure_texts, ", ".join(f"{k} {t}" for k, t in MEASURES.items()))(text)


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words repeat."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _rate(m: Column, name: str) -> Column:
    top, bottom = RATES[name][0].split(" / ")
    return F.try_divide(m[top].cast("double"), m[bottom].cast("double"))


def _gap(sketch: Column, upper: bool) -> Column:
    """The middle of the first wide gap between neighbouring quantiles of one tail, seen from the centre."""
    outward = [TAIL * (1 - k / TAIL_STEPS) for k in range(TAIL_STEPS + 1)]
    tail = F.kll_sketch_get_quantile_double(sketch, F.array(*(F.lit(1 - r if upper else r) for r in outward)))
    gap = lambda i: F.struct(F.abs(tail[i] - tail[i - 1]).alias("width"), ((tail[i] + tail[i - 1]) / 2).alias("middle"))
    gaps = F.transform(F.sequence(F.lit(1), F.lit(TAIL_STEPS)), gap)
    return F.get(F.filter(gaps, lambda g: g["width"] >= WIDE * F.array_max(gaps)["width"]), F.lit(0))["middle"]


def group_limits(measured: DataFrame, m: str) -> DataFrame:
    """Limits per language and source: ``lang, source, <rate>_low, <rate>_high`` from quantile sketches.

    ``measured`` has ``lang``, ``source`` and the struct column named ``m``.
    """
    sketches = written(
        measured.where(F.col(m)["n_words"] > 0)
        .groupBy("lang", "source")
        .agg(F.count("*").alias("docs"), *(F.kll_sketch_agg_double(_rate(F.col(m), r)).alias(r) for r in RATES)),
        "quality_sketches",
    )
    merged = sketches.groupBy(F.col("lang").alias("of_lang")).agg(*(F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in RATES))
    gaps = [_gap(F.col(f"lang_{r}"), upper).alias(f"{r}_{side}") for r in RATES for side, upper in (("below", False), ("above", True))]
    by_lang = written(merged.select("*", *gaps), "quality_tails")
    both = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = []
    for r, (_, two_sided) in RATES.items():
        sketch = F.when(F.col("docs") >= MIN_GROUP, F.col(r)).otherwise(F.col(f"lang_{r}"))
        q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        lang_q1, lang_q3 = (F.kll_sketch_get_quantile_double(f"lang_{r}", F.lit(q)) for q in (0.25, 0.75))
        reach = WIDTH * (q3 - q1)
        low = q1 - reach - F.greatest(lang_q1 - F.col(f"{r}_below"), F.lit(0.0))
        high = q3 + reach + F.greatest(F.col(f"{r}_above") - lang_q3, F.lit(0.0))
        limits += [(low if two_sided else F.lit(float("-inf"))).alias(f"{r}_low"), high.alias(f"{r}_high")]
    return written(both.select("lang", "source", *limits), "quality_limits")


def judge(docs: DataFrame, keep_text: bool = True) -> tuple[DataFrame, str]:
    """``docs``, with or without ``text``, and one more struct column, whose name is returned too: the
    measures, ``base_failed``, ``failed_rates`` (names of the rates outside the group's limits) and ``kept``."""
    m, lang, source = (unused_name(docs, stem) for stem in ("measures", "lang", "source"))
    docs = docs.withColumn(m, measures(F.col("text")))
    # Every text is measured once: the limits and the verdicts read what is written here.
    measured = written(docs if keep_text else docs.drop("text"), "quality_measures")
    limits = group_limits(measured.select("lang", "source", m), m).withColumnsRenamed({"lang": lang, "source": source})
    names = {c: unused_name(docs, c) for c in limits.columns if c not in (lang, source)}
    limits = limits.withColumnsRenamed(names)
    row = F.col(m)
    outside = F.array_compact(
        F.array(
            *(
                F.when((_rate(row, r) < F.col(names[f"{r}_low"])) | (_rate(row, r) > F.col(names[f"{r}_high"])), F.lit(r))
                for r in RATES
            )
        )
    )
    joined = measured.join(
        limits, measured["lang"].eqNullSafe(limits[lang]) & measured["source"].eqNullSafe(limits[source]), "left"
    )
    verdict = F.struct(
        *(row[k].alias(k) for k in MEASURES),
        base_failed(row).alias("base_failed"),
        outside.alias("failed_rates"),
        (~base_failed(row) & (F.size(outside) == 0)).alias("kept"),
    )
    return joined.withColumn(m, verdict).select(*measured.columns), m


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document (``doc_id, text, lang, source``)."""
    judged, v = judge(docs.select("doc_id", "text", "lang", "source"), keep_text=False)
    return judged.select(
        "doc_id",
        *(f"{v}.{k}" for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")),
        f"{v}.failed_rates",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    judged, v = judge(docs)
    return judged.where(F.col(v)["kept"]).select(*docs.columns)
