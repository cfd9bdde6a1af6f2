"""Text operators against plain loops over the same rows."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import near_duplicates
from tablelab.llm.mixing import mix_sources
from tablelab.llm.private_data import find_private_data, redact
from tablelab.llm.quality import quality_report
from tablelab.llm.substring_dedup import remove_repeated_passages
from tablelab.llm.texts import WordHashes


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_passages(corpus, sample):
    k, seen, expected = 5, set(), []
    for text in sample:
        words = words_of(text)
        removed = set()
        for i in range(len(words) - k + 1):
            window = tuple(words[i:i + k])
            removed.update(range(i, i + k) if window in seen else ())
            seen.add(window)
        expected.append((len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed)))
    got = remove_repeated_passages(corpus(sample), k).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == expected


def test_passages_of_copies(corpus):
    text = " ".join(map(str, range(30)))
    got = remove_repeated_passages(corpus([text, text, text], ids=[3, 3, 9]), 20).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_removed) for r in got] == [(3, 0), (3, 0), (9, 30)]


def test_one_document_of_each_group_stays(spark, corpus):
    """Also if copies share a doc_id or have none; different texts stay whatever their doc_id."""
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    docs = corpus([one, one, one, two, two, three, three, one + " end"], ids=[3, 3, None, None, None, 7, 3, 2])
    kept = near_duplicates(spark, docs, "").collect()
    assert sorted((row.text, row.doc_id) for row in kept) == [(one + " end", 2), (two, None), (three, 3)]


def test_quality(corpus, sample):
    prose = "\n".join(f"Line{i} told mary{i} of dogs{i} and cats{i}, which{i} sat there{i}." for i in range(9))
    texts = [*sample, prose, prose + "\nHome | News | Sport | About\nAll rights reserved.", "a b c " * 40]
    for i, row in enumerate(quality_report(corpus(texts)).orderBy("doc_id").collect()):
        text, words = texts[i] or "", words_of(texts[i])
        places = defaultdict(list)
        for j in range(len(words) - 2):
            places[tuple(words[j:j + 3])].append(j)
        covered = {j + d for at in places.values() if len(at) > 1 for j in at for d in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)), text
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.kept and row.base_failed)
        if i in (len(sample), len(sample) + 1):
            assert row.kept and row.clean_text == prose


#: Invented identifiers; none belongs to anybody.
PRIVATE = ["write a.b@c.example.com_d@e.example or x@y", "1.2.3.4.5.6.7.8 and 300.1.1.1 007.0.0.1 1.2.3",
           "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 22222222222222222222222",
           "+1 (555) 010-9999 +12 +1-2 +49 30 123456 (x)", "é🙂 a@b.example é", "@" * 50 + "9" * 3000 + "." * 50, None, ""]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()] if kind != "email" else []
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_identifiers(corpus, sample):
    texts = [*PRIVATE, *sample]
    for i, row in enumerate(find_private_data(corpus(texts)).orderBy("doc_id").collect()):
        expected = [(m.start(), k, m.end(), m[0]) for k, (kind, pattern) in enumerate(PATTERNS.items())
                    for m in re.finditer(pattern, texts[i] or "") if valid(kind, m[0])]
        assert [tuple(s) for s in row.found] == sorted(expected), texts[i]


def test_identifiers_are_found_once_for_the_result(corpus):
    """The result takes them from where terms were looked for; only the count of all words searches the texts again."""
    plan = find_private_data(corpus(PRIVATE))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("regexp_extract_all(coalesce(text" in line for line in plan.splitlines()) == 1


def test_disclosing_terms(corpus):
    """A made-up name that only occurs beside one address goes with it; common words stay."""
    texts = [f"Ask Zorblat about item {i} at z@mail.example today" for i in range(4)] + [f"Ask about item {i} today" for i in range(30)]
    found = find_private_data(corpus(texts))
    clean = [r[0] for r in found.orderBy("doc_id").select(redact(F.col("text"), F.col("spans"))).collect()]
    assert clean[0] == "Ask <term> about item 0 at <email> today"
    assert clean[4:] == texts[4:]


def test_disclosing_terms_of_few_lines(corpus):
    """One line with an address is enough, and one use of the made-up name elsewhere does not clear it."""
    texts = ["Ask Zorblat about it at z@mail.example today", "Zorblat called"] + ["Ask about it at noon today"] * 60
    found = find_private_data(corpus(texts))
    clean = [r[0] for r in found.orderBy("doc_id").select(redact(F.col("text"), F.col("spans"))).collect()]
    assert clean == ["Ask <term> about it at <email> today", *texts[1:]]


def test_disclosing_terms_of_odd_words(corpus):
    """Made-up words beside an address: marks at their ends stay, as do those without a letter or too short."""
    texts = ["(Zorblat), «x--Y»... 4711 1.2,3 ab 9z9! 日本語。 -- z@mail.example"] + ["Nobody wrote today"] * 90
    found = find_private_data(corpus(texts))
    clean = [r[0] for r in found.orderBy("doc_id").select(redact(F.col("text"), F.col("spans"))).collect()]
    assert clean == ["(<term>), «<term>»... 4711 1.2,3 ab <term>! <term>。 -- <email>", *texts[1:]]


def test_disclosing_names_in_the_address(corpus):
    """Made-up people: a name goes with the address that contains it, also on other lines with it."""
    texts = ["Jon Smyth, jon.smyth@mail.example", "jon.smyth@mail.example or +1 (555) 010-9999: Smyth"] + ["Nobody wrote today"] * 90
    found = find_private_data(corpus(texts))
    clean = [r[0] for r in found.orderBy("doc_id").select(redact(F.col("text"), F.col("spans"))).collect()]
    assert clean == ["<term> <term>, <email>", "<email> or <phone>: <term>", *texts[2:]]


def test_terms_are_removed_where_they_were_found(corpus):
    """Made-up people: another text with the same doc_id, or also without one, keeps all its words."""
    person, weather = "Jon Smyth, jon.smyth@mail.example", "Weather is fine in the north today"
    docs = corpus([person, weather, None, person, weather, *["Nobody wrote today"] * 90], ids=[1, 1, 1, None, None, *range(5, 95)])
    clean = {r[0] for r in find_private_data(docs).select(redact(F.coalesce("text", F.lit("-")), F.col("spans"))).collect()}
    assert clean == {"<term> <term>, <email>", weather, "-", "Nobody wrote today"}


def test_mixing(corpus):
    rng = random.Random(1)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(900)]
    texts = ["w " * rng.randrange(40) for _ in sources]
    rows = mix_sources(corpus(texts, sources)).collect()
    by = defaultdict(list)
    for row in rows:
        assert row.size == len(texts[row.doc_id].split()) and row.copies <= 3
        by[row.source].append(row)
    total = sum(row.size for row in rows)
    targets = {s: part[0].target for s, part in by.items()}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, part in by.items():
        assert part[0].source_size == sum(row.size for row in part)
        assert targets[source] <= 3 * part[0].source_size
        assert abs(sum(row.size * row.copies for row in part) - targets[source]) <= 40
    again = {row.doc_id: row.copies for row in mix_sources(corpus(texts, sources)).collect()}
    assert again == {row.doc_id: row.copies for row in rows}
    assert mix_sources(corpus([])).collect() == []


def shares(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing out again and again what is over, one source at a time."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    fixed = {}
    while True:
        open_ = [s for s in sources if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        targets = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if targets[s] > most * sizes[s]]
        if not over:
            return fixed | targets
        fixed[over[0]] = most * sizes[over[0]]


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 0}, {"a": 0, "b": 7, "c": 500, "d": 1, None: 90}, {"a": 0}, {"x": 5},
                                   {"a": 1, "b": 2, "c": 900, "d": 3, "e": 40, "f": 4}])
def test_targets(corpus, sizes):
    rows = mix_sources(corpus(["w " * size for size in sizes.values()], list(sizes))).collect()
    assert {r.source: pytest.approx(r.target) for r in rows} == shares(sizes)


def test_documents_without_an_id_are_mixed_apart(spark):
    rows = [(None, f"{i} " * 10, "a") for i in range(40)] + [(None, "w " * 400, "b")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("source = 'a'").collect()
    assert len(got) == 40 and len({r.copies for r in got}) > 1


def check_search(texts, got, k):
    """Compare rows of a search, for each 20th text, with the scores of all pairs."""
    found = defaultdict(list)
    for row in got.orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.doc_id, round(row.score, 6)))
    words = [[w.lower().strip(string.punctuation) for w in words_of(text)] for text in texts]
    mean, n = sum(map(len, words)) / len(words), len(words)
    counts, uses = list(map(Counter, words)), Counter(word for doc in words for word in set(doc))
    for q in range(0, len(texts), 20):
        scores = []
        for i, doc in enumerate(counts):
            score = sum(math.log(1 + (n - uses[w] + .5) / (uses[w] + .5)) * doc[w] * 2.2
                        / (doc[w] + 1.2 * (.25 + .75 * len(words[i]) / mean)) for w in counts[q].keys() & doc.keys())
            if score:
                scores.append((-score, i))
        assert found.get(q, []) == [(i, round(-score, 6)) for score, i in sorted(scores)[:k]]


def test_table_of_word_hashes_stays_small():
    hashes = WordHashes()
    values = [hashes[b"%d" % i] for i in range(150_000)]
    assert len(hashes) <= 100_000 and len(set(values)) == 150_000
    assert [hashes[b"%d" % i] for i in range(10)] == values[:10]
