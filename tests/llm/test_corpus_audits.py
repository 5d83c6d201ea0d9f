"""Source comparison, fill-in-middle and benchmark overlaps against plain Python, on rows made up here."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from rankloom.llm.contamination import benchmark_overlaps, without_overlaps
from rankloom.llm.fill_in_middle import BLOCK_BYTES, fill_in_middle, original_text
from rankloom.llm.source_terms import source_divergence

# "a.b" and "key" must not confuse an operator.
SCHEMA = "doc_id long, text string, `a.b` string, key int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_fill_in_middle(spark):
    random = np.random.default_rng(1)
    texts = [None, "", "\n", "a", "no end", "a\nb", "\n\n\n", "é\nü\n", "has <S> in it\n", "<\nP>\n<", "x\r\ny\r\n"]
    texts += ["".join(random.choice(["é", "a", "\n", "<", "S>"], n)) for n in (50, 3000, BLOCK_BYTES, 9 * BLOCK_BYTES)]
    texts += ["ß" * 30_000, "line\n" * 9000] + ["one\ntwo\nthree"] * 40
    made = fill_in_middle(table(spark, texts), seed=3, percent=80, suffix_first=40)
    found = made.withColumn("restored", original_text()).collect()
    assert len(found) == len(texts)
    forms = Counter()
    for r in found:
        text = texts[r.doc_id] or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"3:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        one, two = sorted(x % (len(units) + 1) for x in h[:2])
        parts = ["".join(u) for u in (units[:one], units[one:two], units[two:])]
        expected = (len(units), "plain", None, None, text)
        if text and not re.search("<[PSM]>", text) and h[2] % 100 < 80:
            prefix, middle, suffix = parts
            spm = h[3] % 100 < 40
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
            expected = (len(units), "spm" if spm else "psm", len(prefix), len(middle), output)
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert r.restored == text
        forms[r.form] += 1
    assert min(forms[f] for f in ("plain", "spm", "psm")) > 3
    assert fill_in_middle(table(spark, texts).limit(0), seed=3).count() == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_overlaps(spark):
    random = np.random.default_rng(2)
    vocabulary = ["a", "b", "Öl", "x1", "7", "ñ", "C", "kg"]
    items = [(i, " ".join(random.choice(vocabulary, n))) for i, n in enumerate([3, 9, 10, 11, 25, 40, 1])]
    items += [(9, items[5][1]), (9, items[4][1]), (None, items[3][1]), (11, None), (12, "?!"), (13, "a B ñ-7")]
    texts = [None, "", "...", "A, b: ñ 7!", "a b n 7", items[5][1].upper().replace(" ", " -\n")]
    for _ in range(40):
        words = random.choice([*vocabulary, "other"], random.integers(1, 90)).tolist()
        at, item = int(random.integers(0, len(words))), items[int(random.integers(0, 6))][1].split()
        texts.append(" ".join([*words[:at], *item[int(random.integers(0, 3)) :], *words[at:]]))
    expected = {}
    for n, text in enumerate(texts):
        words, hits, ids = words_of(text), set(), set()
        for name, item in items:
            sought = words_of(item)
            size = min(10, len(sought))
            for i in range(len(sought) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == sought[i : i + size]:
                        hits |= set(range(j, j + size))
                        ids.add("" if name is None else str(name))
        expected[n] = (len(words), sorted(hits), sorted(ids))
    documents, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlaps(documents, benchmark)
    assert {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in found.collect()} == expected
    in_parts = benchmark_overlaps(documents, benchmark, pass_bytes=90)
    assert {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in in_parts.collect()} == expected
    cleaned = without_overlaps(found)
    assert cleaned.columns == documents.columns
    for r in cleaned.collect():
        gone = set(expected[r.doc_id][1])
        assert words_of(r.text) == [w for i, w in enumerate(words_of(texts[r.doc_id])) if i not in gone]
    nothing = benchmark_overlaps(documents, benchmark.limit(0)).agg(F.sum(F.size("hit_words") + F.size("item_ids"))).first()
    assert nothing[0] == 0
    assert benchmark_overlaps(documents.limit(0), benchmark).count() == 0


def divergence(rows, most):
    """The report of ``source_divergence``, from its definition."""
    groups, holders = defaultdict(Counter), defaultdict(set)
    for n, (text, lang, source) in enumerate(rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        for t in terms:
            holders[lang or "", t].add(n)
    result = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (one, t), h in holders.items() if one == lang and len(h) >= 3]
        counts = {s: c for (one, s), c in groups.items() if one == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        q = shares(sum(counts.values(), Counter()))
        p = {s: shares(c) for s, c in counts.items()}
        for s, c in counts.items():
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in counts if o != s]
            above = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if c[t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", sorted(above)[:most])):
                result |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(items))}
    return result


def test_source_divergence(spark):
    random = np.random.default_rng(4)
    words = ["Ünder", "the", "THE", "the,the", "a-b", "b c", "it's", "zz9zz", "\U0001f600", "É", "--", "rare"]
    rows = [(None, None, None), ("", "en", "void"), (" \n", "de", None), ("one two", "only", "x")]
    rows += [(f"odd{i}-pair odd{i}", "en", "s1") for i in range(3)]  # "pair" is held by three chunks of one document each
    for i in range(150):
        chosen = random.choice(words[: 6 + i % 7], random.integers(0, 40))
        rows.append(("\t".join(chosen) + " " * (i % 3), ["en", "de", None][i % 3], f"s{min(i % 11, 4)}"))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int").repartition(4)
    found = list(map(tuple, source_divergence(documents, most_terms=5).collect()))
    expected = divergence(rows, 5)
    assert len(found) == len(expected)
    assert set(found) == expected
    assert source_divergence(documents.limit(0)).count() == 0
