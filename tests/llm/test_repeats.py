"""Repeated passages, phrases and spelling variants against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cohortkit.llm import phrases, repeated_passages, spelling


def _repeats(texts, length):
    """Spans and remaining bytes of each text, from a count of every passage."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + length] for text in data for i in range(len(text) - length + 1))
    for text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        yield spans, bytes(letter for letter, cut in zip(text, gone) if not cut)


@pytest.mark.parametrize("length, most", [(64, 5), (200, 3), (200, 100_000)])
def test_repeated_passages_match_brute_force(spark, length, most):
    rng = random.Random(length + most)

    def text(n):
        return "".join(rng.choices("abcdé ", k=n))

    base, passage = [text(rng.randrange(700)) for _ in range(15)], text(260)
    texts = [*base, None, "", base[0], "x" * 400, "ab" * 200, "x" * (length - 1), "x" * length, text(30_000)]
    for original in base[:8]:
        for extra in ("", "zz"):
            k = rng.randrange(len(original) + 1)
            texts.append(original[:k] + extra + original[k + 1 :])
    texts += [text(rng.randrange(200)) + passage[rng.randrange(50) :] + text(50) for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, node string, at int")
    got = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in repeated_passages.without_repeats(docs.repartition(3), length, most).collect()}
    assert got == dict(enumerate(_repeats(texts, length)))


def test_a_repeated_row_repeats_its_passages(spark):
    text = "".join(random.Random(0).choices("abcdefgh ", k=250))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "short"), (None, None)], "doc_id int, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, len(r.kept), len(r.spans)) for r in repeated_passages.without_repeats(docs).collect())
    assert got == [(0, 0, 0, 0), (1, 250, 0, 1), (1, 250, 0, 1), (2, 5, 5, 0)]
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def _collocations(docs, least, top):
    found, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        within = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= counts[p[i : i + k]]}
        ranked = []
        for p, a in often.items():
            if p not in within:
                cuts = [(1000 * a * sizes[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, sizes[lang], -score


@pytest.mark.parametrize("least, top", [(5, 25), (20, 2000)])
def test_collocations_match_brute_force(spark, least, top):
    rng = random.Random(least)
    vocabulary = ["a", "B", "the", "é", "Ça", "of", "new", "york", "city", "l'or", " "]
    docs = [(None, "en"), ("", "fr"), (" . ,", "de")]
    for i in range(200):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randrange(60)))
        docs.append((text + (" New York City hall" if i % 3 else ""), rng.choice(["en", "en", None, "und"])))
    frame = spark.createDataFrame([(t, lang, "x", 7) for t, lang in docs], "text string, lang string, phrase string, n int")
    got = [tuple(r) for r in phrases.collocations(frame.repartition(3), least, top).collect()]
    assert sorted(got) == sorted(_collocations(docs, least, top)) and got
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_a_frequent_phrase_is_sent_once_per_core_not_per_partition(spark):
    docs = [(f"green tea w{i} green tea", "en") for i in range(400)]
    frame = spark.createDataFrame(docs, "text string, lang string").repartition(40)
    runs = [tuple(r) for r in phrases.phrase_runs(frame).collect()]
    cores = spark.sparkContext.defaultParallelism
    # Two words, their pair and the number of all words; the words that occur once stay out.
    assert {r[1] for r in runs} == {"", "green", "tea", "green tea"} and len(runs) <= 4 * cores
    assert sum(r[3] for r in runs if r[1] == "green tea") == 800


def test_a_full_trie_spills_sorted_runs_and_loses_nothing():
    rng = random.Random(2)
    added, trie, spilled = Counter(), phrases.PhraseTrie(container=4), Counter()
    for step in range(3000):
        phrase = tuple(rng.choices("abc", k=rng.randint(1, 5)))
        added[phrase] += 2
        trie.add(phrase, 2)
        for run in trie.spill(0.5) if step % 500 == 499 else ():
            assert run == sorted(run) and len({phrase[0] for phrase, _ in run}) == 1
            spilled.update(dict(run))
    for run in trie.spill():
        spilled.update(dict(run))
    assert spilled == added and trie.size == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most_frequent", [4, 1 << 16])
def test_spelling_groups_match_brute_force(spark, most_frequent):
    rng = random.Random(most_frequent)
    counts = {"".join(rng.choices("aé", k=rng.randint(6, 8))): rng.choice([5, 6, 25, 125, 700]) for _ in range(120)}
    counts |= {"colour": 5000, "color" + "x": 5000, "colours": 900}
    near = {w: [v for v in counts if _edits(v, w) == 1] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")
    got = {tuple(r) for r in spelling.spelling_groups(words, most_frequent=most_frequent).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert spelling.spelling_groups(words.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = ["Straße STRASSE strasse", None, "", "naïveté naïveté! Naïveté-NAÏVETÉ 123abcdef abcdef_abcdef"]
    got = spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"), least=1).collect()
    assert {r.word: r.n for r in got} == {"straße": 1, "strasse": 2, "naïveté": 3, "naÏvetÉ": 1, "abcdef": 3}
