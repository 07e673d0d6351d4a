"""Corpus operators against brute force, over small rows made up for these tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import fingerprints, line_duplicates, mixing, near_duplicates, passages, phrase_index, sharding

SCHEMA = "doc_id long, text string, source string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows() -> list[tuple]:
    """Texts with copies, small edits, shared passages, and odd cases."""
    draw = random.Random(4)
    words = [f"w{i}é" if i % 5 == 0 else f"W{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=k)) for k in (60, 80, 45, 200, 25, 30)]
    edited = texts[0].split()
    edited[30] = "changed"
    passage = " ".join(texts[3].split()[50:90])
    texts += [texts[0], " ".join(edited), texts[1] + " more", passage + "\n" + texts[4], texts[4] + "\n" + passage]
    texts += [None, "", "  \t", "one", "one two", "ONE TWO", "one two three", "a b c d e " * 30]
    return [(i, t, [None, "a", "b"][i % 3], "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(docs, size, percent):
    sets = {}
    for i, text, *_ in rows():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    found = by_id(near_duplicates.near_duplicates(docs, size, percent))
    assert {i: (len(s), group[i], group[i] == i) for i, s in sets.items()} == {
        i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()
    }


def test_later_passages_go_and_first_ones_stay(docs):
    seen, want = set(), {}
    for i, text, *_ in rows():
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = by_id(passages.without_repeated_passages(docs))
    assert want == {i: (r["n_words"], r["n_removed"], r["text"]) for i, r in found.items()}


def test_phrases_are_found_exactly_and_nearby(spark, docs):
    text = rows()[3][1].split()
    items = [("long", " ".join(text[5:20]).lower()), ("short", "one two"), ("none", None), ("loose", f"{text[14]} {text[10]} {text[12]}")]
    items = spark.createDataFrame(items, "item_id string, text string")
    index = phrase_index.build_index(docs.withColumn("matches", F.lit("own")))
    found = by_id(phrase_index.search(index, items))
    assert [tuple(m) for m in found[3]["matches"]] == [("long", 5, 20)]
    assert [i for i, r in found.items() if "short" in [m[0] for m in r["matches"]]] == [15, 16, 17]
    assert found[11]["matches"] == [] and found[11]["n_words"] == 0 and found[3]["shard"] == "own"
    near = by_id(phrase_index.search(index, items, reach=4))
    assert {i: r["matches"] for i, r in near.items()} == {i: r["matches"] for i, r in found.items()}
    assert "loose" in [m[0] for m in near[3]["nearby"]] and near[11]["nearby"] == []


def test_search_in_blocks_matches_brute_force(spark, docs, monkeypatch):
    draw = random.Random(6)
    texts = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for i, t, *_ in rows()}
    items = {"none": [], "short": ["one", "two"]}
    for k in range(12):
        source = texts[draw.choice([0, 1, 2, 3, 10])]
        start = draw.randrange(len(source) - 14)
        items[f"item{k}"] = source[start : start + 14] if k % 2 else draw.sample(source[start : start + 14], 14)
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 60)
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id string, text string")
    found = by_id(phrase_index.search(phrase_index.build_index(docs), table, window=10, reach=10))
    for i, words in texts.items():
        exact, near, wide = set(), set(), set()
        for item, of_item in items.items():
            size = min(10, len(of_item))
            for run in (of_item[k : k + size] for k in range(len(of_item) - size + 1) if size):
                exact |= {item} if any(words[k : k + size] == run for k in range(len(words))) else set()
                near |= {item} if any(set(run) <= set(words[max(0, k - 5) : k + 6]) for k in range(len(words))) else set()
                wide |= {item} if any(set(run) <= set(words[max(0, k - 10) : k + 11]) for k in range(len(words))) else set()
        assert exact == {m[0] for m in found[i]["matches"]}
        # Words within five of one place are within ten of each other.
        assert near | exact <= {m[0] for m in found[i]["nearby"]} <= wide


def test_fingerprints_locate_shared_stretches(docs):
    one, two = fingerprints.PrefixHashes("xx" + "same text é" * 9 + "A"), fingerprints.PrefixHashes("same text é" * 9 + "B")
    assert one.common_extension(2, two, 0) == 99 and one.common_extension(0, two, 0) == 0
    assert fingerprints.likeness(one.fingerprint(), one.fingerprint()) == 1.0
    found = by_id(fingerprints.compare_with_next(docs, 3))
    texts = {i: t or "" for i, t, *_ in rows()}
    assert {i: len(t) for i, t in texts.items()} == {i: r["n_chars"] for i, r in found.items()}
    assert found[0]["fingerprint"] == found[6]["fingerprint"] != found[7]["fingerprint"]
    following = {i: texts[i - 1 if i else max(texts)] for i in texts}
    for i, text in texts.items():
        edited = text[: len(text) - len(text) // 2] + following[i][: len(text) // 2]
        assert found[i]["edited_fingerprint"] == fingerprints.PrefixHashes(edited).fingerprint()


def test_likeness_follows_scattered_edits_and_shifts():
    draw = random.Random(3)
    text, other = ("".join(draw.choices("abcdefghij klmnop", k=10_000)) for _ in range(2))

    def like(a: str, b: str) -> float:
        return fingerprints.likeness(*(fingerprints.PrefixHashes(t).fingerprint() for t in (a, b)))

    assert like(text, text[:500] + "Z" + text[501:9500] + "Z" + text[9501:]) > 0.95
    assert like(text, f"<{text}>") > 0.95
    assert like(text, text[:5000] + other[:5000]) == pytest.approx(0.5, abs=0.15)
    assert like(text, text[5000:] + text[:5000]) > 0.95
    assert like(text, other) < 0.02 and like("", text) == 0 and like("", "") == 1
    assert 0 < like("abc", "abd") < 1 and like("ab" * 5000, "ab" * 4000) > 0.95


def test_near_copies_of_lines_leave_one(spark):
    line = "The quick brown fox jumps over the lazy dog while seven wizards mix a very odd potion in the old tower tonight"
    texts = [(1, f"{line}\nalone here"), (2, f"{line} again\n\n{line}"), (3, None), (4, ""), (5, "something else entirely on this line")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = by_id(line_duplicates.without_duplicate_lines(docs))
    assert {i: r["text"] for i, r in found.items()} == {1: texts[0][1], 2: "", 3: None, 4: "", 5: texts[4][1]}


def test_lines_that_only_begin_alike_all_stay(spark):
    # Made-up addresses, table rows and unspaced text.
    lines = [f"https://example.org/{word * 6}" for word in ("maps", "tyres", "brakes")]
    lines += [f"2024-01-01\t{value * 9}\t{value}" for value in ("17", "203", "94")]
    lines += ["道路の状態を調べる" + rest for rest in ("ために車を走らせた", "会議は来週に開かれます")]
    lines += ["identifier_of_" + letter * 3 + "".join(map(str, range(n, n + 9))) for n, letter in enumerate("abc")]
    docs = spark.createDataFrame([(1, "\n".join([*lines, lines[0] + "/"]))], "doc_id long, text string")
    assert by_id(line_duplicates.without_duplicate_lines(docs))[1]["text"].split("\n") == lines


def test_line_groups_match_all_pairs(docs):
    rows = docs.where("text is not null").select("doc_id", "text").collect()
    places = {(r["doc_id"], i): line for r in rows for i, line in enumerate(r["text"].split("\n")) if line.strip(" ")}
    lines = sorted(set(places.values()))
    sets = [{line[i : i + 9] for i in range(max(1, len(line) - 8))} for line in lines]
    group, holders = list(range(len(lines))), {}
    for i, own in enumerate(sets):
        shared = Counter(j for shingle in own for j in holders.get(shingle, ()))
        for j in (j for j, n in shared.items() if 180 * n >= 80 * (len(own) + len(sets[j]))):
            group = [group[i] if g == group[j] else g for g in group] if group[i] != group[j] else group
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    number, first = {line: g for line, g in zip(lines, group, strict=True)}, {}
    for place in sorted(places):
        first.setdefault(number[places[place]], place)
    found = {(r["doc_id"], r["line_no"]): (r["first_doc_id"], r["first_line_no"]) for r in line_duplicates.duplicate_lines(docs).collect()}
    assert found == {place: first[number[line]] for place, line in places.items()}


def test_near_copies_meet_among_many_lines_from_one_template(spark):
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz "
    template = "".join(draw.choices(letters, k=300))
    lines = [template + "".join(draw.choices(letters, k=100)) for _ in range(150)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(line + "!" for line in lines))], "doc_id long, text string")
    found = line_duplicates.duplicate_lines(docs).collect()
    assert len(found) == 300
    assert all((r["first_doc_id"], r["first_line_no"], r["kept"]) == (1, r["line_no"], r["doc_id"] == 1) for r in found)


def test_mixture_meets_capped_targets_and_repeats(spark):
    docs = [(i, "w " * (5 + i % 7), "abcd"[min(3, i % 40)]) for i in range(4000)] + [(9999, None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string")
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    first, again = (mixing.copies_to_take(sized).collect() for _ in range(2))
    assert {(r["doc_id"], r["copies"]) for r in first} == {(r["doc_id"], r["copies"]) for r in again}
    taken, targets = Counter(), {}
    for r in first:
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = (r["target"], r["source_size"])
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    assert all(t <= 3 * s + 1e-6 and abs(taken[k] - t) <= 12 for k, (t, s) in targets.items())
    assert mixing.mixed(docs).columns == docs.columns


def test_shards_are_equal_in_rows_and_sources(spark):
    docs = spark.createDataFrame([(i, "t", "a" if i % 3 else None) for i in range(1000)] + [(5, "t", "a")] * 5, "doc_id long, text string, source string")
    found = sharding.interleaved_shards(docs, 8).collect()
    slots = {k: sorted(r["slot"] for r in found if r["shard"] == k) for k in range(8)}
    assert sum(map(len, slots.values())) == 1005 and {len(s) for s in slots.values()} <= {125, 126}
    assert all(s == list(range(len(s))) for s in slots.values())
    of_a = Counter(r["shard"] for r in found if r["source"] == "a")
    assert max(of_a.values()) - min(of_a.values()) <= 2


def test_sharding_sends_texts_over_the_network_once(spark):
    docs = spark.createDataFrame([(i, "t", "a") for i in range(100)], "doc_id long, text string, source string")
    execution = sharding.interleaved_shards(docs, 8)._jdf.queryExecution()
    plan = execution.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    sent = re.findall(r"\) Exchange *\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(sent) > 3 and sum("document#" in columns or "first#" in columns for columns in sent) == 1


@pytest.mark.parametrize(
    "work",
    [
        near_duplicates.near_duplicates,
        passages.without_repeated_passages,
        fingerprints.compare_with_next,
        line_duplicates.duplicate_lines,
        mixing.mixed,
        sharding.interleaved_shards,
    ],
)
def test_empty_tables_stay_empty(spark, work):
    assert work(spark.createDataFrame([], SCHEMA)).count() == 0


def test_clashing_columns_are_replaced(docs):
    found = sharding.interleaved_shards(docs.withColumn("slot", F.lit("own")), 3)
    assert found.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert {r["shard"] for r in found.collect()} == {0, 1, 2}


def test_rows_without_an_id_are_kept(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (None, "a b c", "s"), (1, "a b c", None)], "doc_id long, text string, source string")
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 3
    assert fingerprints.compare_with_next(docs).count() == 3
    assert np.isin([r["shard"] for r in sharding.interleaved_shards(docs, 3).collect()], [0, 1, 2]).all()


def test_crowded_groups_keep_every_link_with_few_comparisons(spark, monkeypatch):
    # Copies that drift apart step by step, and others that stay just below the limit.
    draw = random.Random(8)
    words = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    texts, now = [], list(words)
    for _ in range(120):
        now[draw.randrange(200)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(now))
    for _ in range(80):
        apart = list(words)
        for place in draw.sample(range(200), 9):
            apart[place] = f"y{draw.randrange(10**6)}"
        texts.append(" ".join(apart))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(196)} for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group.copy(), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]

    compared, confirm = [], near_duplicates._confirm

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_confirm", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {i: r["component_id"] for i, r in by_id(near_duplicates.near_duplicates(docs)).items()} == dict(enumerate(group))
    assert sum(compared) <= 10 * len(texts)
