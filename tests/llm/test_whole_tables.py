"""Corpus operators on small tables that the tests build, odd rows included.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobpulse.llm import benchmark_leaks, bpe, exact_copies, jobs, language_id, license_scan, near_copies, repeated_spans, set_links, shards, text_scores, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, lang_pred string, _id string"
WORDS = [a + b for a in ("ba", "ku", "ri", "mo", "te", "sal") for b in ("n", "lo", "dar", "mi", "pe", "x", "ton")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 300)
    words = base.split()
    near = [" ".join([*words[: 10 + k], "changed", *words[11 + k :]]) for k in range(5)]
    odd = [
        (None, "no id here", None, None), (None, None, None, None), (50, None, "en", "s"), (51, "", "en", None), (52, " \t\n ", None, "s"),
        (53, "123 456 !!", "en", "s"), (54, base, "en", "s"), (54, base, "en", "s"), (55, base.replace(" ", "\n "), "en", "s"), (56, "MİT License 東京 mit license", "en", "s"),
        (57, "a" * 30_000, "en", "s"), (58, prose(9, 20_000), "en", "s"), (59, "x <|endoftext|> y's  z \u00a0\x1c", "en", "s"), (60, "two words", "en", "s"), (61, "two words", "en", "s"),
    ]
    made = [(i, t, "en", "s") for i, t in enumerate([base, *near, *(prose(s, 120) for s in range(20, 30))])]
    return [(*r, "own", "x") for r in made + odd]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_keep_the_smallest_id(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(normal(text), []).append(doc_id)
    got = exact_copies.copy_decisions(docs).collect()
    want = Counter()
    for text, ids in groups.items():
        least = min((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, least, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)


def test_exact_copies_without_frequent_digests_are_the_same(docs):
    one, other = (exact_copies.copy_decisions(docs, support=s).collect() for s in (1e-4, 0.9))
    assert Counter(map(str, one)) == Counter(map(str, other))


def test_dropping_copies_leaves_one_row_of_each_text(docs, rows):
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    texts = [normal(r["text"]) for r in left.collect()]
    assert sorted(texts) == sorted({normal(t) for _, t, *_ in rows})


def test_shards_hold_every_record_in_even_numbers(docs, rows):
    placed = shards.shard_records(docs, 4, F.lit(100), seed=3, bucket_bytes=500).collect()
    assert Counter(tuple(r)[:-2] for r in placed) == Counter(rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) - len(rows) / 4) < 1


def test_shards_are_written_in_order(spark, docs, rows, scratch_dir):
    path = f"{scratch_dir}/shards"
    shards.write_shards(docs.select("doc_id", "text"), path, 3, F.lit(100))
    assert Counter((r["doc_id"], r["text"]) for r in spark.read.parquet(path).collect()) == Counter(r[:2] for r in rows)
    for shard in range(3):
        slots = [r["slot"] for r in spark.read.parquet(f"{path}/shard={shard}").coalesce(1).collect()]
        assert sorted(slots) == list(range(len(slots)))


def test_shard_files_follow_the_slots(spark, docs, scratch_dir):
    path = f"{scratch_dir}/shards"
    shards.write_shards(docs, path, 2, F.lit(100), bucket_bytes=500)
    for shard in range(2):
        folder = f"{path}/shard={shard}"
        files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
        slots = [r["slot"] for f in files for r in spark.read.parquet(f"{folder}/{f}").coalesce(1).collect()]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_shard_listing_is_read_from_written_shards(spark, docs, rows, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    placed = jobs.shuffled_shards_job(spark, scratch_dir)
    files = placed.inputFiles()
    assert files and all("/shard=" in f for f in files)
    written = spark.read.parquet(files[0].rpartition("/shard=")[0])
    assert Counter((r["doc_id"], r["text"], r["lang"]) for r in written.collect()) == Counter(r[:3] for r in rows)
    got = Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in placed.collect())
    assert got == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(docs, rows):
    sets = [(i, shingles(t)) for i, t, *_ in rows]
    want = Counter()
    for n, (i, a) in enumerate(sets):
        want[i, sum(len(a & b) >= 0.8 * len(a | b) for m, (_, b) in enumerate(sets) if m != n and a)] += 1
    got = near_copies.near_copies(docs).collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in got) == want
    assert {r["class_id"] for r in got if r["doc_id"] in (0, 1, 2, 3, 4, 5, 54, 55)} == {0}
    assert {r["doc_id"]: r["class_id"] for r in got}[51] == 51


@pytest.mark.parametrize("rows_in_a_task", [10, 1000])
def test_large_buckets_split_and_meet_in_blocks(spark, monkeypatch, rows_in_a_task):
    monkeypatch.setattr(near_copies, "GROUP_ROWS", rows_in_a_task)
    monkeypatch.setattr(near_copies, "SMALL", 4)
    monkeypatch.setattr(near_copies, "SPLITS", 3)
    monkeypatch.setattr(set_links, "BLOCK", 10)
    words = prose(2, 200).split()
    texts = [" ".join([*words[:k], f"new{k}", *words[k + 1 :]]) for k in range(5, 45)]
    got = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [shingles(t) for t in texts]
    assert {r["doc_id"]: r["n_links"] for r in got} == {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert {r["class_id"] for r in got} == {0}


QUESTIONS = [
    (1, "A train leaves Rome at 9 and goes 60 km each hour, how far does Anna get by 12 if Anna starts at 9?"),
    (2, "too short"), (None, None),
]


def leaks_of(spark, texts, questions=QUESTIONS):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(questions, "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r["reworded"] for r in benchmark_leaks.benchmark_leaks(docs, items).collect()}


def test_leaks_are_found_also_with_other_values(spark):
    question = QUESTIONS[0][1]
    other = question.replace("9", "7").replace("60", "85").replace("Anna", "Bert").replace("12", "11")
    mixed = question.replace("Anna get", "Bert get").replace("at 9 and", "at 4 and")
    texts = [f"Some talk. {question} More.", f"{prose(3, 50)}. {other}", mixed, prose(4, 80), None, ""]
    assert leaks_of(spark, texts) == {(0, 1): False, (1, 1): True}


def test_leaks_of_short_questions_and_of_many_numbers_are_found(spark):
    questions = [(1, "What is 15 + 27 + 33 - 8?"), (2, "Who discovered radium?"), (3, "What is 5 times 7?"), (4, "Did Anna, Bert, Carl, Dora, Emil and Fred meet?")]
    texts = [
        "So we ask: What is 15 + 27 + 33 - 8? It is 67.", "What is 15 + 27 + 33 - 9?", "Who discovered radium? Who discovered gold?", "what is 6 times 8",
        "Who discovered it?", f"{prose(6, 30)}. Did Anna, Bert, Carl, Dora, Emil and Fred meet?", "Did Gina, Hugo, Ida, Jan, Kim and Lea meet?",
    ]
    assert leaks_of(spark, texts, questions) == {(0, 1): False, (1, 1): True, (2, 2): False, (3, 3): True, (5, 4): False, (6, 4): True}


def test_questions_are_found_again_with_all_values_changed(spark):
    pick = random.Random(11)
    names = ["Anna", "Bert", "Carla", "David", "Emma", "Fritz", "Gina", "Hugo"]

    def question(subject, values):
        a, b, *n = values
        return f"In the {subject} {a} gives {b} {n[0]} coins, {n[1]} stamps and {n[2]} {subject} cards, then {n[3]} + {n[4]} + {n[5]} more. How many has {b}?"

    values = lambda: [*pick.sample(names, 2), *pick.sample(range(2, 900), 6)]
    subjects = [f"{a}{b}" for a in WORDS[:10] for b in WORDS[10:20]]
    items = [(i, question(s, values())) for i, s in enumerate(subjects)]
    texts = [f"{prose(i, 40)}. {question(s, values())} {prose(i + 500, 40)}" for i, s in enumerate(subjects)]
    found = leaks_of(spark, texts + [prose(i, 90) for i in range(900, 950)], items)
    assert sum((i, i) in found for i in range(len(subjects))) >= 0.9 * len(subjects)
    assert all(document < len(subjects) for document, _ in found)


def test_long_runs_of_separators_do_not_stop_the_search(spark):
    # a made-up rule of dashes between two copies of a question
    question = QUESTIONS[0][1]
    assert leaks_of(spark, [question + "-" * 200_000 + question]) == {(0, 1): False}


def test_only_keys_of_documents_are_kept_between_the_passes(spark, monkeypatch):
    kept = []
    keep = benchmark_leaks.cut_lineage
    monkeypatch.setattr(benchmark_leaks, "cut_lineage", lambda df: kept.append(df.columns) or keep(df))
    leaks_of(spark, ["No question at all stands here."])
    assert kept[-1] == ["found_id", "found_key"]


def test_dropping_leaks_keeps_clean_documents(spark, docs):
    items = spark.createDataFrame([*QUESTIONS, (3, prose(25, 120))], "item_id long, text string")
    left = benchmark_leaks.drop_leaks(docs, items)
    assert left.columns == docs.columns
    assert left.count() == docs.count() - 1


def test_languages_are_told_apart_on_held_out_texts(spark):
    kinds = {"xa": ["tion", "ing", "the", "er"], "xb": ["keit", "sch", "der", "ung"], "xc": ["eau", "que", "les", "oir"]}

    def text(lang, seed):
        pick = random.Random(f"{lang}{seed}")
        return " ".join("".join(pick.choices(kinds[lang], k=pick.randint(1, 3))) for _ in range(30))

    learned = spark.createDataFrame([(text(k, i), k) for k in kinds for i in range(30)] + [(None, "xa"), ("tion", None)], "text string, lang string")
    model = language_id.learn_languages(learned)
    asked = [(i, text(k, i), k) for k in kinds for i in range(100, 130)] + [(1, None, "und"), (2, "12 !", "und"), (3, "", "und")]
    got = language_id.identify_languages(spark.createDataFrame(asked, "n long, text string, want string"), model, kept=["want"]).collect()
    assert len(got) == len(asked) and sum(r["want"] == r["lang_pred"] for r in got) >= 0.95 * len(asked)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_cross_parsing_counts_longest_matches(monkeypatch):
    monkeypatch.setattr(language_id, "PIECE", 50)
    pick = random.Random(7)
    learned = "".join(pick.choices("abc d", k=200)).encode()

    def parsed(text):
        count = 0
        while text:
            size = max((n for n in range(1, len(text) + 1) if text[:n] in learned), default=1)
            text, count = text[size:], count + 1
        return count

    texts = [b"", b"z", b"azb", learned[:50], *("".join(pick.choices("abc dz", k=pick.randint(1, 170))).encode() for _ in range(60))]
    offsets = language_id.np.cumsum([0, *map(len, texts)])
    got = language_id.count_phrases(language_id.np.frombuffer(b"".join(texts), "uint8"), offsets, *language_id.SuffixAutomaton.of(learned).steps())
    assert got.tolist() == [sum(parsed(t[i : i + 50]) for i in range(0, len(t), 50)) for t in texts]


def test_a_language_with_one_short_text_takes_no_others(spark):
    labelled = [(prose(s, 40), "xa") for s in range(40)] + [("zz", "xb"), ("", "xc"), ("12", "xd")]
    model = language_id.learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    asked = spark.createDataFrame([(prose(s, 30),) for s in range(100, 120)], "text string")
    assert {r["lang_pred"] for r in language_id.identify_languages(asked, model).collect()} == {"xa"}


def test_the_longest_url_rule_decides(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    urls = {
        "http://a.EXAMPLE.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"), "http://x.com/a://b": ("x.com", "/a://b", "com/", "allow"), "http://b.net/es/": ("b.net", "/es/", "net/es/", "block"),
        "http://notexample.com?en/": ("notexample.com", "", None, "allow"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, kept=["url"]).collect()
    assert {r["url"]: tuple(r)[1:] for r in got} == urls


def test_text_scores_equal_exact_counts(docs, rows):
    got = text_scores.score_texts(docs, F.col("doc_id") % 3 != 2).collect()
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    count = Counter(w for i, t, *_ in rows if i is not None and i % 3 != 2 for w in split(t))
    size = sum(count.values()) + len(count) + 1
    want = Counter((i, len(split(t)), sum(count[w] > 0 for w in split(t)), round(sum(math.log10((count[w] + 1) / size) for w in split(t)), 4)) for i, t, *_ in rows)
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in got) == want
    assert all(r["score"] <= 0 for r in got)


def test_rare_words_are_counted_in_the_shuffle(docs, monkeypatch):
    every = {str(r) for r in text_scores.score_texts(docs, F.lit(True)).select("doc_id", "n_known", F.round("base_score", 4)).collect()}
    monkeypatch.setattr(text_scores, "FREQUENT_WORDS", 16)
    assert every == {str(r) for r in text_scores.score_texts(docs, F.lit(True)).select("doc_id", "n_known", F.round("base_score", 4)).collect()}


def test_scores_do_not_depend_on_how_large_a_filter_is_broadcast(docs, monkeypatch):
    scores = lambda: Counter((r["doc_id"], r["n_tokens"], round(r["score"], 6)) for r in text_scores.score_texts(docs, F.col("doc_id") % 3 != 2).collect())
    every = scores()
    monkeypatch.setattr(text_scores, "FILTER_BITS", 1 << 12)
    assert scores() == every


@pytest.mark.parametrize("crowd", [repeated_spans.CROWD, 3])
def test_repeated_bytes_equal_brute_force(docs, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    some = docs.where("doc_id is not null")
    starts, cover = {}, {}
    texts = sorted({(i, t or "") for i, t, *_ in rows if i is not None})
    for i, text in texts:
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if starts.setdefault(data[at : at + 100], (i, at)) != (i, at):
                gone[at : at + 100] = b"\x01" * 100
        cover[i, text] = bytes(b for b, g in zip(data, gone) if not g), sum(gone)
    got = repeated_spans.remove_repeated(some).collect()
    assert len(got) == some.count()
    found = {(r["doc_id"], bytes(r["kept_bytes"]), r["n_bytes"] - len(r["kept_bytes"])) for r in got}
    assert found == {(i, *kept) for (i, _), kept in cover.items()}


def test_tokens_equal_the_library_and_decode_again(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = bpe.token_round_trip(docs, path, kept=["text"]).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_license_phrases_equal_brute_force(spark):
    texts = [
        "Released under the MIT License. the mit-license", "Licensed under the Apache License, Version 2.0.", "GNU General Public License", "general public", None, "",
        "Licensed under CC BY-NC 4.0.", "M\u0130T license", prose(5, 100), "mit mit license",
    ]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = [(i, label) for label, p in license_scan.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert row["n_words"] == len(words) and [tuple(p) for p in row["places"]] == sorted(want)
    assert [r["template_labels"] for r in got[:3]] == [["mit"], ["apache"], ["gpl"]] and got[6]["template_labels"] == ["cc-by-nc"]


def test_empty_tables_give_no_rows(empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        exact_copies.copy_decisions(empty), exact_copies.drop_copies(empty), shards.shard_records(empty, 3, F.lit(1)), near_copies.near_copies(empty), near_copies.keep_one_of_each(empty),
        benchmark_leaks.benchmark_leaks(empty, empty.withColumnRenamed("doc_id", "item_id")), language_id.identify_languages(empty, language_id.learn_languages(empty)),
        url_filter.judge_urls(empty, [("com/", "allow")], url_col="text"), text_scores.score_texts(empty, F.lit(True)), repeated_spans.remove_repeated(empty),
        bpe.token_round_trip(empty, path), license_scan.scan_licenses(empty),
    ):
        assert result.count() == 0


def test_pipeline_stages_keep_clean_documents(spark, docs, scratch_dir):
    spark.createDataFrame([*QUESTIONS, (3, prose(25, 120))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    left = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {r["doc_id"] for r in left}
    assert {0, *range(6, 16), 56, 57, 58, 59, 60} - {11} == ids - {None}
    assert all(r["token_ids"] is not None for r in left)
