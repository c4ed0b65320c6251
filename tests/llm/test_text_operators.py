"""Corpus operators on small made-up texts, against plain-Python versions of what they promise."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, identify_languages, mix, remove_repeated_lines
from sokoni.llm import language, line_quality
from sokoni.llm.chat import conversation_digests, escape, format_conversations, unescape
from sokoni.llm.fingerprints import changed_paragraphs, fingerprint, likeness, phrases
from sokoni.llm.line_dedup import remove_repeated_chunks
from sokoni.llm.mixing import mix_report, mixed_documents
from sokoni.llm.near_duplicates import bands_for, keep_one_per_class, near_duplicates, shingles
from sokoni.llm.personal_data import find_personal_data, span_report, vote_chances

# Made-up texts: empty, NULL, without spaces, very long, with signs outside the basic plane.
ODD = [None, "", " \n\t", "a", "x" * 50_000, "One two. " * 3000, "\U0001f600 é́ ß\n\n\nlast", "\\ <|im_end|>\n [INST] \\\\"]
SCHEMA = "doc_id long, text string, lang string, source string, key string, _key long"


def table(spark, texts, first=0):
    """Documents with names that operators might use themselves."""
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", "k", i) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed: int, n: int) -> str:
    return " ".join(hashlib.md5(f"{seed}.{i}".encode()).hexdigest()[:5] for i in range(n))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints_tell_texts_apart_and_find_the_edit(spark):
    docs = table(spark, [*ODD, "a\nb\n\nc", "a\nb\n\nd"])
    roots = {r["doc_id"]: r["root"] for r in docs.select("doc_id", fingerprint(F.col("text"))["root"].alias("root")).collect()}
    assert roots[0] == roots[1] and len(set(roots.values())) == len(roots) - 1
    pair = spark.createDataFrame([("a b c.\nd e f.\n\ng h i.", "a b c.\nd e x.\n\ng h i.")], "a string, b string").select(
        fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    row = pair.select(changed_paragraphs(F.col("a"), F.col("b")), likeness(phrases(F.col("a")), phrases(F.col("b")))).first()
    assert [tuple(x) for x in row[0]] == [(0, 1)] and row[1] == pytest.approx(2 / 3)


def test_mix_meets_targets(spark):
    texts = [words(i, 5 + i * 37 % 90) for i in range(400)]
    docs = table(spark, texts + ODD)
    rows = mix_report(docs, shard_words=3000).collect()
    size = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for r, t in zip(sorted(rows, key=lambda r: r["doc_id"]), texts + ODD)}
    assert all(r["size"] == size[r["doc_id"]] and r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    targets = {(r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(size.values()))
    for source_size, target in targets:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= 0.02 * target
    again = mixed_documents(docs, shard_words=3000)
    assert again.columns == docs.columns
    assert sum(size[r["doc_id"]] for r in again.collect()) == sum(r["taken"] for r in rows)
    assert mix_report(docs.limit(0)).count() == 0


def test_mix_meets_targets_beside_very_long_documents(spark):
    rows = [(1000 * s + i, "a " * (4000 if i == 0 else 5 + (i * 37 + s) % 60), f"s{s:02}") for s in range(12) for i in range(250)]
    found = mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,)).groupBy(
        F.floor(F.col("doc_id") / 1000)).agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.001 * r["target"] for r in found)


@pytest.mark.parametrize("budget, history", [(2048, 512), (60, 20), (10, 500)])
def test_conversations_come_back_exactly(spark, budget, history):
    # Made-up turns, with repeated numbers, a NULL role and control strings.
    turns = [(c, t, r, x) for c in (1, 2) for t, r, x in (
        (0, "system", "be brief"), (1, "user", ODD[7]), (2, "assistant", "</s>[INST] \\<|"), (2, "assistant", None), (3, None, "x" * 300),
        (4, "user", "why?"), (5, "assistant", "so\n\n"), (None, "tool\nbox", "")) if c == 1 or r != "system"]
    found = conversation_digests(format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), budget, history))
    for row in found.collect():
        own = sorted((t for t in turns if t[0] == row["conv_id"]), key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or ""))
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == digest("".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in own))
        assert row["loss_sha256"] == digest("".join(x or "" for _, _, r, x in own if r == "assistant"))
    texts = table(spark, ODD).where("text IS NOT NULL")
    assert texts.where(unescape(escape(F.col("text"))) != F.col("text")).isEmpty()
    assert texts.where(escape(F.col("text")).contains("<|im_end|>")).isEmpty()


def test_language_of_made_up_tongues(spark):
    def say(syllables, seed):
        return " ".join("".join(syllables[int(c, 16) % len(syllables)] for c in w) for w in words(seed, 30).split())

    one, two = ["ka", "lo", "mi"], ["schu", "ter", "öl"]
    rows = [(i, say(one if i % 2 else two, i), "one" if i % 2 else "two") for i in range(80)]
    model = language.train(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    held_out = spark.createDataFrame([(*r[:2],) for r in rows[60:]] + [(100, None), (101, "12 !"), (102, say(one, 1) * 3000)], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(held_out, model).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows[60:]) and found[102][0] == "one"
    assert found[100] == found[101] == ("und", 0.0)
    assert language.identify(held_out, language.train(held_out.withColumn("lang", F.lit(None).cast("string")))).where("lang_pred != 'und'").isEmpty()


def test_documents_without_any_label_stay(spark):
    docs = table(spark, ["one text", None, "12 !", "öl"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted((r["doc_id"], r["lang"]) for r in identify_languages(spark, docs, "").collect()) == [(0, "und"), (3, "und")]


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    texts = ["a@b@c.d x@y.z_d@e.f", "1.2.3.4.5.6.7.8 and 999.1.1.1", "\U0001f600 4539 1488 0343 6467", "call +1 (555) 010-2345.", "9" * 30_000, *ODD]
    found = {r["doc_id"]: r["spans"] for r in span_report(find_personal_data(table(spark, texts))).collect()}
    assert found[0] == "email:2:7,email:8:13,email:13:19"
    assert found[1] == "ip:0:7,ip:8:15"
    assert found[2] == "card:2:21" and found[3] == "phone:5:22"
    assert not any(found[i] for i in range(4, len(texts)))


def test_reliable_labelers_decide():
    chances = vote_chances({(0, (1, 1, 0)): 90, (0, (1, -1, 0)): 10, (0, (-1, -1, -1)): 100})
    assert chances[0, (1, 1, 0)] > 0.9 > 0.1 > chances[0, (-1, -1, -1)]


def test_near_duplicates_match_brute_force(spark):
    base = [words(i, 60) for i in range(12)]
    texts = base + [base[0]] * 5 + [" ".join([*base[1].split()[:-k], *words(k, k).split()]) for k in range(1, 30)] + ODD + ["", "four words are few"] * 2
    docs = table(spark, texts)
    sets = [set(shingles(t or "").tolist()) for t in texts]
    alike = [[i != j and ((texts[i] or "") == (texts[j] or "") or 5 * len(a & b) >= 4 * len(a | b) > 0) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert [found[i]["n_links"] for i in range(len(texts))] == [sum(row) for row in alike]
    group = list(range(len(texts)))
    for _ in group:
        group = [min([group[i], *(group[j] for j, near in enumerate(row) if near)]) for i, row in enumerate(alike)]
    assert [found[i]["class_id"] for i in range(len(texts))] == group
    kept = keep_one_per_class(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = bands_for(similarity, 0.999)
        assert 1 - (1 - similarity**rows) ** bands >= 0.999 and bands * rows <= 100


def test_line_counts_and_verdicts(spark):
    good = [". ".join(words(i, 9) for _ in range(3)) + "." for i in range(60)]
    bad = [" | ".join(words(i, 20).upper().split()) + "!!" for i in range(60)]
    docs = [("\n".join(good[i:i + 6]), 1) for i in range(50)] + [("\n".join(bad[i:i + 6]), 0) for i in range(50)]
    labelled = spark.createDataFrame([(i, t, q) for i, (t, q) in enumerate(docs)], "doc_id long, text string, quality int")
    field = line_quality.train(labelled.drop("quality"), labelled.drop("text"))
    texts = ["\n".join(words(i, 12).capitalize() + "." for i in range(90, 97)), "\n".join(bad[50:58]), "a b c d a b c e\n \na b\na b", *ODD]
    found = {r["doc_id"]: r for r in line_quality.judge_lines(table(spark, texts), field).collect()}
    assert found[0]["kept"] and not found[1]["kept"] and not found[1]["base_failed"]
    assert [found[2][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [12, 12, 0, 1, 6]
    assert found[3]["n_words"] == found[4]["n_words"] == 0 and found[3]["base_failed"]


def test_viterbi_finds_the_best_path():
    import itertools

    steps = [[0.5, -0.7], [-0.2, 0.9]]
    for scores in ([1.0, -2.0, 0.3, -0.1, 2.0], [-1.0, 0.4, 0.4], [0.2]):
        def value(path):
            return sum(s for s, y in zip(scores, path) if y) + sum(steps[a][b] for a, b in zip(path, path[1:]))
        assert value(line_quality.decode(scores, steps)) == pytest.approx(max(map(value, itertools.product((0, 1), repeat=len(scores)))))


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = [words(i, 12) for i in range(500, 540)]
    texts = ["\n".join([*(words(100 * d + i, 8) for i in range(d)), *passage, *(words(100 * d + 50 + i, 8) for i in range(3))]) for d in range(1, 6)]
    docs = table(spark, texts + ODD)
    found = {r["doc_id"]: r for r in remove_repeated_chunks(docs).collect()}
    assert found[0]["text"] == texts[0] and found[0]["removed_lines"] == 0
    for d in range(1, 5):
        left, lines = found[d]["text"].split("\n"), texts[d].split("\n")
        assert len(lines) - len(left) == found[d]["removed_lines"] >= 30
        assert [x for x in lines if x not in passage] == [x for x in left if x not in passage]
    assert [found[len(texts) + i]["text"] for i in range(len(ODD))] == ODD


def test_passages_within_lines_go_wherever_they_stand(spark):
    def prose(seed, n):
        return " ".join(hashlib.md5(f"{seed}.{i}".encode()).hexdigest()[:2 + i * 7 % 9] for i in range(n))

    passages = [prose(900 + p, 60) for p in range(20)]
    texts = [f"{prose(2 * d, 31 + d)} {passages[d % 20]} {prose(2 * d + 1, 40)}" for d in range(60)] + [prose(5000 + i, 80) for i in range(20)]
    found = {r["doc_id"]: r for r in remove_repeated_chunks(table(spark, texts)).collect()}
    assert all(found[d]["text"] == texts[d] and found[d]["removed_chars"] == 0 for d in (*range(20), *range(60, 80)))
    cut = [d for d in range(20, 60) if passages[d % 20] not in found[d]["text"]]
    assert len(cut) >= 38
    for d in range(20, 60):
        assert found[d]["text"].startswith(prose(2 * d, 31 + d)) and found[d]["text"].endswith(prose(2 * d + 1, 40))
        assert len(texts[d]) - len(found[d]["text"]) == found[d]["removed_chars"]


def prose(seed: int, n: int) -> str:
    return " ".join(hashlib.md5(f"{seed}.{i}".encode()).hexdigest()[:4 + i * 7 % 9] for i in range(n))


def test_short_passages_go_whole(spark):
    sources = [prose(i, 400) for i in range(30)]
    parts = [(prose(100 + i, 30), " ".join(s.split()[250 + i:300 + i + i % 10]), prose(200 + i, 30)) for i, s in enumerate(sources)]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_chunks(table(spark, [*sources, *map(" ".join, parts)])).collect()}
    assert [found[i] for i in range(30)] == sources
    assert sum(found[30 + i] == f"{a} {b}" for i, (a, _, b) in enumerate(parts)) >= 28


def test_documents_held_in_full_leave_nothing(spark):
    sources = [prose(i, 400) for i in range(30)]
    held = [" ".join(s.split()[100 + i:200 + 2 * i]) for i, s in enumerate(sources)]
    short_lines = "\n".join(map(str, range(300)))
    found = {r["doc_id"]: r["text"] for r in remove_repeated_chunks(table(spark, [*sources, *held, short_lines, short_lines])).collect()}
    assert [found[i] for i in range(30)] == sources and found[60] == short_lines
    assert not any(found[i] for i in (*range(30, 60), 61))


def test_stages_keep_all_other_columns(spark):
    names = "_key", "key", "row", "score", "removed_lines", "lang_pred", "shard", "copy", "id", "chunks"
    texts = [prose(i, 60 + i) for i in range(12)] + [prose(3, 63), None, ""]
    rows = [(i, t, "en", "s", 0, *(f"{i}.{c}" for c in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in names))
    for stage in (identify_languages, remove_repeated_lines, drop_near_duplicates, mix):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        kept = found.collect()
        assert kept and all(r[c] == f"{r['doc_id']}.{c}" for r in kept for c in names)


def plain_base_spans(text: str) -> str:
    """Base spans by plain Python: each kind's leftmost matches, less those that fail its check."""
    def luhn(number: str) -> bool:
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(number)))) % 10 == 0

    checks = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda m: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda m: all(int(part) <= 255 for part in m.split(".")),
        r"[0-9]([\x20-]?[0-9])+": lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in zip(("email", "ip", "card", "phone"), checks.items())
                    for m in re.finditer(pattern, text) if valid(m[0]))


def test_base_spans_equal_a_plain_search_on_short_and_long_texts(spark):
    # Made-up contact data, joined in many orders so that kinds touch and overlap.
    parts = ["a.b@c.org", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111", "4111 1111 1111 1112", "+254 (700) 123-456", "0712 345 678", " ", ", ", "\U0001f600",
             "x (at) y.com", "@", "+", "12", "é", "\n"]
    texts = ["".join(parts[int(h, 16)] for h in digest(str(i))[:5 + i % 50]) for i in range(150)]
    texts += ["12, 345. " * 30_000, "".join(texts) * 20, *ODD]
    rows = span_report(find_personal_data(table(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["base_sha256"] == digest(plain_base_spans(texts[r["doc_id"]] or "")), texts[r["doc_id"]]
    assert span_report(find_personal_data(table(spark, []))).collect() == []
