"""Finding benchmark questions inside documents, also with other numbers and names.

Texts are brought to templates: a number, a name (a capitalised word within a
sentence) and a unit after a number each become a typed placeholder. Windows of
template words are matched by a hash join, and so are windows of the words as
they stand: a window of nothing but placeholders is found only that way. For
matched places the values behind the placeholders are compared: a question with
new parameters replaces the same value by the same value everywhere, so an
inconsistent place does not count.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.columns import with_computed
from jobpulse.session import bounded_broadcast, cut_lineage

WINDOW = 6  # template words
MIN_COVERED = 0.5  # share of a question's windows that a document must hold
BROADCAST_ROWS = 1_000_000  # about 32 bytes each

# Units of measure that may follow a number.
UNITS = [
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "mile", "miles", "meters", "metres", "kilometers",
    "mg", "g", "kg", "grams", "kilograms", "pound", "pounds", "tons", "ml", "l", "liters", "litres", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degrees", "mph", "kmh",
]

NAME_MARK = "\x01"
NAME, NUMBER, UNIT = SLOTS = (1, 2, 3)


def template_words(text: Column) -> Column:
    """Lower-case words of a text; one that stands where a name does begins with a mark.

    The separator is matched possessively: Java's regular expressions go one call deeper for each character otherwise.
    """
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"([\p{Ll},;:] )(\p{Lu}\p{Ll})", "$1\x01$2")
    return F.array_remove(F.split(F.lower(marked), r"(?:[^\p{L}\p{M}\p{N}\x01.,]|[.,](?![0-9]))++"), "")


def _is_number(word: Column) -> Column:
    return F.substring(word, 1, 1).between("0", "9")


def _unmarked(word: Column) -> Column:
    return F.translate(word, NAME_MARK, "")


def _kinds(words: Column, literals: Column) -> Column:
    """Hash of each word, or the placeholder it becomes."""

    def kind(word: Column, at: Column) -> Column:
        unit = word.isin(UNITS) & (at > 0) & _is_number(F.get(words, at - 1))
        slot = F.when(F.startswith(word, F.lit(NAME_MARK)), NAME).when(_is_number(word), NUMBER).when(unit, UNIT)
        return F.coalesce(slot.cast("long"), F.get(literals, at))

    return F.transform(words, kind)


def _templates(texts: DataFrame) -> DataFrame:
    """``texts`` with ``words``, their hashes ``literals`` and their ``kinds`` in place of ``body``."""
    worded = with_computed(texts, words=template_words(F.col("body"))).drop("body")
    hashed = with_computed(worded, literals=F.transform("words", lambda w: F.xxhash64(_unmarked(w))))
    return with_computed(hashed, kinds=_kinds(F.col("words"), F.col("literals")))


def _windows(texts: DataFrame, length: int, *kept: str, **more: Callable[[Column], Column]) -> DataFrame:
    """``kept, at, template, literal``: each run of ``length`` words, hashed with its placeholders and as it stands.

    ``more`` names further fields, computed from the place where a window begins.
    """
    count = F.size("kinds") - length + 1
    of = lambda hashes, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)])

    def window(i: Column) -> Column:
        further = [made(i).alias(name) for name, made in more.items()]
        return F.struct(i.alias("at"), of("kinds", i).alias("template"), of("literals", i).alias("literal"), *further)

    made = F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), window))
    return texts.select(*kept, F.inline(made))


def _both_hashes() -> Column:
    return F.when(F.col("template") != F.col("literal"), F.array("template", "literal")).otherwise(F.array("literal"))


def _text_windows(texts: DataFrame, length: int) -> DataFrame:
    return _windows(texts, length, "id", "text_key").select("id", "text_key", F.explode(_both_hashes()).alias("hash"))


def _worded_windows(texts: DataFrame, length: int) -> DataFrame:
    """Windows of a text with their own words ``ours``, so that nobody has to carry the whole text along."""
    windows = _windows(texts, length, "id", "text_key", ours=lambda i: F.slice("words", i + 1, length))
    return windows.select("id", "text_key", "at", "ours", F.explode(_both_hashes()).alias("hash"))


def _item_windows(items: DataFrame, length: int) -> DataFrame:
    """Windows that are looked for: by their words and, with a word beside the placeholders, by their template.

    A template of nothing but placeholders would match any list of names or numbers.
    """
    worded = F.exists(F.slice("kinds", F.col("at") + 1, length), lambda k: ~k.isin(*SLOTS))
    hashes = F.when(worded, _both_hashes()).otherwise(F.array("literal"))
    return _windows(items.where(F.col("length") == length), length, "item", "length", "n_windows", "kinds").select(
        "item", "length", "n_windows", F.col("at").alias("item_at"), F.explode(hashes).alias("hash")
    )


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    min_covered: float = MIN_COVERED,
) -> DataFrame:
    """Pairs of a document and a question it holds: ``id_col, item_col, covered, reworded, text_key``.

    ``covered`` is the share of the question's windows found; ``reworded`` says
    that at least one number, name or unit differs. ``text_key`` tells rows with the same or no
    id apart. A question of fewer words than a window is one window as a whole.
    Null and empty texts hold nothing; questions with a null id are
    reported with it; repeated rows give one pair.
    """
    items = cut_lineage(
        _templates(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("body")))
        .withColumnRenamed("words", "item_words")
        .where(F.size("item_words") > 0)
        .withColumn("length", F.least(F.size("kinds"), F.lit(window)))
        .withColumn("n_windows", F.size("kinds") - F.col("length") + 1)
        .dropDuplicates(["item", "item_words"])
    )
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect()) or [window]  # from 1 to ``window``
    of_lengths = lambda made: reduce(DataFrame.unionAll, map(made, lengths))
    wanted = of_lengths(lambda n: _item_windows(items, n))
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.xxhash64(text_col).alias("text_key"))
    sought = {n: bounded_broadcast(wanted.where(F.col("length") == n), BROADCAST_ROWS) for n in lengths}
    templates = _templates(keyed)
    found = (
        of_lengths(lambda n: _text_windows(templates, n).join(sought[n], "hash"))
        .groupBy("id", "text_key", "item", "n_windows")
        .agg(F.size(F.collect_set("item_at")).alias("n_found"))
        .where(F.col("n_found") >= min_covered * F.col("n_windows"))
    )
    found = cut_lineage(found.select(F.col("id").alias("found_id"), F.col("text_key").alias("found_key")).distinct())

    # values behind the placeholders, for the documents found only; their windows are cut again with the words in them
    suspects = keyed.join(
        bounded_broadcast(found, BROADCAST_ROWS),
        F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")),
        "left_semi",
    )
    worded = _templates(suspects)
    value = lambda words, at: _unmarked(F.get(F.col(words), at))
    place = (
        of_lengths(lambda n: _worded_windows(worded, n).join(sought[n], "hash"))
        .join(items.select(F.col("item").alias("its_item"), "item_words", "kinds"), F.col("item").eqNullSafe(F.col("its_item")))
        .select(
            "id", "text_key", "item", "n_windows", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
            F.filter(
                F.transform(
                    F.sequence(F.lit(0), F.col("length") - 1),
                    lambda k: F.struct(
                        F.get("kinds", F.col("item_at") + k).alias("kind"),
                        value("item_words", F.col("item_at") + k).alias("theirs"),
                        value("ours", k).alias("ours"),
                    ),
                ),
                lambda s: s["kind"].isin(*SLOTS),
            ).alias("slots"),
        )
    )
    aligned = place.groupBy("id", "text_key", "item", "n_windows", "shift").agg(
        F.collect_set("item_at").alias("windows"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    )
    consistent = aligned.where(F.size("slots") == F.size(F.array_distinct(F.col("slots.theirs"))))
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("windows")))) / F.col("n_windows")
    return (
        consistent.groupBy("id", "text_key", "item", "n_windows")
        .agg(covered.alias("covered"), F.max(F.exists("slots", lambda s: s["theirs"] != s["ours"])).alias("reworded"))
        .where(F.col("covered") >= min_covered)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "covered", "reworded", "text_key")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark question; all others as they were."""
    leaks = cut_lineage(benchmark_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct())
    held = bounded_broadcast(leaks, BROADCAST_ROWS)
    return docs.join(held, docs[id_col].eqNullSafe(held["_id"]) & (F.xxhash64(docs[text_col]) == held["_key"]), "left_anti")
