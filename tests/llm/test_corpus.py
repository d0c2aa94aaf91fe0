"""Corpus operators against brute force, exact round trips and made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import embedding_duplicates, exact_duplicates, language_profiles, mixing, near_duplicates, packing
from cohortkit.llm import page_text, token_counts, toxicity, transcripts
from cohortkit.llm.page_examples import labelled_pages
from cohortkit.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, digest string, size int, keep_id int, node string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", 1, 2, None) for i, t, s in rows], SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, nulls, empty texts and one very long text."""
    rng = random.Random(4)
    base = [words(rng, 60) for _ in range(12)]
    texts = [*base, None, "", "  ", "One", "one", base[0].upper(), base[0], words(rng, 30_000)]
    for text in base[:6]:
        parts = text.split()
        for k in (1, 2, 5, 9):
            for _ in range(k):
                parts[rng.randrange(60)] = "edit"
            texts.append(" ".join(parts))
    return [(i, t, random.Random(i).choice(["a", "b", None])) for i, t in enumerate(texts)]


def labels_of(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(60, 90)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = labels_of(91, edges)
    assert got == {i: want[i] for e in edges for i in e if e[0] != e[1]}


def test_last_of_equal_texts_stays(spark, rows):
    low = {i: (t or "").translate({c: c + 32 for c in range(65, 91)}) for i, t, _ in rows}
    want = {i: (max(j for j in low if low[j] == t), sum(u == t for u in low.values())) for i, t in low.items()}
    docs = frame(spark, rows)
    got = exact_duplicates.duplicate_groups(docs, runs=5, fan_in=2).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
    assert all(r.text_sha256 == hashlib.sha256(low[r.doc_id].encode()).hexdigest() and r.kept == (r.doc_id == r.keep_id) for r in got)
    kept = exact_duplicates.drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({k for k, _ in want.values()})


def test_every_round_merges_sorted_runs(spark, rows):
    digests = exact_duplicates.text_digests(frame(spark, rows))
    plan = exact_duplicates.merge_runs(digests, runs=8, fan_in=2)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortAggregate") == 8 and "HashAggregate" not in plan


def test_near_duplicates_match_all_pairs(spark, rows):
    def shingles(text, width):
        w = (text or "").lower().split()
        return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())

    docs = frame(spark, rows)
    for width in (2, 5):
        sets = [shingles(t, width) for _, t, _ in rows]
        links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
        want = labels_of(len(sets), links)
        got = near_duplicates.near_duplicate_groups(docs, width=width, list_tile=2, set_tile=2).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in range(len(sets))}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want)


def test_other_texts_of_a_dropped_id_stay(spark):
    """Made-up texts; two documents share the id 5."""
    rng = random.Random(9)
    text, other = words(rng, 60), words(rng, 60)
    docs = frame(spark, [(1, text, "s"), (5, text + " edit", "s"), (5, other, "s")])
    assert sorted((r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(docs).collect()) == [(1, text), (5, other)]


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 8))
    vectors = [*base, *(base[:15] + 0.3 * rng.normal(size=(15, 8))), base[0], 3 * base[1]]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7, [1.0, 0.0]]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    near = unit @ unit.T >= 0.9
    want = labels_of(len(vectors), list(zip(*np.nonzero(near))))
    expected = {i: (near[i].sum() - 1, want[i]) for i in range(len(vectors))}
    expected |= {100 + i: (0, 100 + i) for i in range(len(odd))}
    df = spark.createDataFrame(rows + [(100 + i, v, 0) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, links int")
    got = embedding_duplicates.embedding_duplicate_groups(df, leading=3, block=10).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(3)
    docs = frame(spark, [(i, words(rng, rng.randint(0, 40)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)])
    mix = mixing.mix_sources(docs, block=8).collect()
    assert len(mix) == 900 and all(r.taken <= 3 * r["size"] for r in mix)
    total = sum(r["size"] for r in mix)
    by_source = {r.source: r for r in mix}
    assert sum(r.target for r in by_source.values()) == pytest.approx(total)
    for source, r in by_source.items():
        assert abs(sum(x.taken for x in mix if x.source == source) - r.target) <= 3
        assert r.target <= 3 * r.source_size
    assert sorted(mixing.mix_sources(docs.repartition(5), block=8).collect(), key=str) == sorted(mix, key=str)
    assert mixing.apply_mix(docs, mixing.mix_sources(docs)).count() == sum(
        r.copies for r in mixing.mix_sources(docs).collect() if r.copies
    )


def test_best_fit_decreasing_matches_a_plain_search():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 200):
        lengths = rng.integers(1, 33, n)
        rooms: list[int] = []
        for length in sorted(lengths.tolist(), reverse=True):
            fit = min((r for r in rooms if r >= length), default=None)
            if fit is None:
                rooms.append(32 - length)
            else:
                rooms[rooms.index(fit)] = fit - length
        sequence, _ = packing.best_fit_decreasing(lengths, 32)
        assert len(set(sequence.tolist())) == len(rooms)


def test_packed_pieces_give_back_every_document(spark, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    packed = packing.pack_documents(frame(spark, rows), RANKS, longest=64, shard_size=50).collect()
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == [*range(len(pieces))] and sum(r.length for r in pieces) == len(ids)
        assert all(r.length == 64 for r in pieces[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    places: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 64


def test_languages_of_unseen_texts(spark):
    """Made-up languages that favour different syllables."""
    rng = random.Random(6)
    syllables = {"x": ["ka", "to", "ri", "mu"], "y": ["sch", "ent", "ür", "ab"], "z": ["éa", "lou", "que", "nt"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, make(lang), lang, None) for i, lang in enumerate("xyz" * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, share string")
    prototypes = language_profiles.fit(df.where("doc_id < 60"))
    assert language_profiles.with_language(df.where("doc_id >= 60"), prototypes).where("lang_pred <> lang").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "ka" * 100_000)], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in language_profiles.with_language(odd, prototypes).collect()}
    assert got == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("x", True)}
    assert language_profiles.with_language(odd, language_profiles.fit(df.limit(0))).where("lang_pred = 'und'").count() == 4


def test_emoji_are_no_letters():
    vectors = language_profiles.text_vectors(["😀🎉 12", "ka to", "ka 😀🎉 to", "𐐨𐐩𐐪"])
    assert vectors.any(1).tolist() == [False, True, True, True]
    assert np.array_equal(vectors[1], vectors[2])


def test_toxicity_sees_through_disguise(spark):
    """Made-up texts; 'blorghead' plays the insult."""
    rng = random.Random(8)
    vocabulary = ["the", "green", "garden", "holds", "many", "little", "flowers", "and", "trees", "house", "water", "stone"]
    make = lambda bad: " ".join(rng.sample(vocabulary, 8) + ["blorghead"] * bad)
    rows = [(i, make(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 1), (901, "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.fit(df, df)
    texts = ["you blorghead", "you bl0rgh3ad!", "you b l o r g h e a d now", "you blorrrrghead", "the green garden", "", None, "the " * 50_000]
    assert (scorer.scores(texts) >= 0.7).tolist() == [True] * 4 + [False] * 4
    scored = toxicity.with_score(df, scorer)
    assert scored.where("text IS NOT NULL AND (score >= 0.7) <> (toxic = 1)").count() == 0
    assert toxicity.fit(df, df.limit(0)).scores(["blorghead"])[0] < 0.01


def test_toxicity_weights_do_not_depend_on_tasks(spark):
    """Made-up texts; few are toxic, so most tasks see the ordinary words in other texts only."""
    df = spark.createDataFrame([(i, "green garden" + " blorghead" * (i % 80 == 0), int(i % 80 == 0)) for i in range(400)], "doc_id long, text string, toxic int")
    one, many = (toxicity.fit(df, df, tasks=n).weights for n in (1, 16))
    assert np.array_equal(one, many)
    assert many[toxicity.word_features("garden")].max() == 0 < many[toxicity.word_features("blorghead")].min()


def test_disguised_words_are_read_whole(spark):
    """Made-up spellings; 'igloosnort' plays the insult."""
    model = toxicity.character_model(spark.createDataFrame([("the igloosnort holds many green stones and cool water",)] * 50, "text string"))
    for token in ("!gloosnort", "(!gloosnort", '"!gloosnort!"', "igl00snort", "!gl00sn0rt!", "igloosnnort", "1g|oosnor+"):
        assert "igloosnort" in toxicity.restored_words(token, model), token
    assert set(toxicity.restored_words("cool", model)) == {"cool"} and toxicity.restored_words("1,200!", model) == []


def test_token_counts_match_every_segmentation():
    scores = {p: -1.0 - (zlib.crc32(p.encode()) % 97) / 20 for p in ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "é"]}

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(scores[word[:k]], 1, word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores]
        size = len(word[0].encode())
        ways.append((token_counts.UNKNOWN * size, size, word[1:]))
        found = [(s + best(rest)[0], n + best(rest)[1]) for s, n, rest in ways]
        return max(found, key=lambda x: (round(x[0], 9), -x[1]))

    rng = random.Random(1)
    tokens = {"▁" + "".join(rng.choices("abcéx", k=rng.randint(0, 6))) for _ in range(150)}
    assert token_counts.count_tokens(tokens, token_counts.with_endings(scores)) == {w: best(w)[1] for w in tokens}


def test_token_counts_of_odd_texts(spark):
    """White space counts; a text in parts has as many tokens as its segmentation in one go."""
    vocabulary = RANKS.replace("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    code = "def f(x):\r\n\tif x:\n        return  x\n\n\n    a = 'é\u3000b'  \n"
    texts = [None, "", " \n", "the the", "the " * 50_000, "a b\nc\n\nd", code]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_count(df, vocabulary).collect()}
    assert [got[i] for i in range(6)] == [0, 0, 2, 2, 50_001, 7]
    whole = "▁" + code.replace(" ", "▁")
    assert got[6] == token_counts.count_tokens([whole], token_counts.with_endings(token_counts.piece_scores(vocabulary)))[whole]


def test_main_text_of_unseen_pages(spark):
    model = page_text.default_model()
    right = total = 0
    for pieces in labelled_pages(60, seed=77):
        starts = np.cumsum([0] + [len(h) for h, _ in pieces])
        blocks = list(page_text.leaf_blocks("".join(h for h, _ in pieces)))
        truth = [int(pieces[int(np.searchsorted(starts, at, "right")) - 1][1]) for at, _, _ in blocks]
        right += sum(a == b for a, b in zip(model.labels([f for _, _, f in blocks]), truth))
        total += len(blocks)
    assert right / total > 0.97
    page = "<nav><a href='#'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three <b>f</b>our. <p>Five.</article><script>var x='</p>'</script>"
    df = spark.createDataFrame([(1, page, "kept"), (2, None, None), (3, "", None), (4, "<p>" + "word " * 100_000, None)], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.with_main_text(df).collect()}
    assert got[1] == ("A & B One two three four. Five.", 31) and got[2] == got[3] == ("", 0) and got[4][1] in (0, 499_999)


def test_comments_inside_an_article_go():
    """Made-up pages: comments within the article, and a body whose classes tell its state."""
    story = "<h1>Title</h1><p>The first paragraph of a short story.</p><p>The second one.</p><p>A third.</p>"
    want = "Title The first paragraph of a short story. The second one. A third."
    comments = "<div id='comments'><p>I liked this story very much, thank you.</p><div><p>Me too.</p></div></div>"
    for page in (
        f"<html><body><article>{story}{comments}</article></body></html>",
        f"<html><body><div class='content'>{story}</div>{comments}</body></html>",
        f"<html><body class='menu-closed comment-open'><nav><a href='#'>Home</a></nav><article>{story}</article></body></html>",
    ):
        assert page_text.main_text(page, page_text.default_model()) == want, page


def test_icons_do_not_swallow_the_text_after_them():
    for icon in ("<svg-icon name='x'></svg-icon>", "<svg class='a>b' />", "<svg/>", "<object-view>", "<svg><path d='M0'/></svg>"):
        assert [text for _, text, _ in page_text.leaf_blocks(f"<p>{icon}One.</p><p>Two.</p><svg><text>no</text></svg>")] == ["One.", "Two."], icon


def test_roles_and_rendering_of_transcripts(spark):
    """Made-up chats with different speaker marks."""
    chats = {
        "User: Hi there?\nBot: Hello.\nHow are you?": "ua",
        "### Context\nBe kind.\n### Human\nTell me more.\n### AI\nHere it is, in full length.": "sua",
        "[10:32] Customer - Is it open?\n[10:33] Agent - Yes, it is open until six today.": "ua",
    }
    names = {"s": "system", "u": "user", "a": "assistant"}
    df = spark.createDataFrame([(t, None) for t in [*chats, None, "", "\n \n"]], "transcript string, roles string")
    got = {r.transcript: r for r in transcripts.with_turns(df).collect()}
    for text, roles in chats.items():
        assert got[text].roles == [names[r] for r in roles]
    assert got[next(iter(chats))].rendered == "<|user|>\nHi there?\n<|end|>\n<|assistant|>\nHello.\nHow are you?\n<|end|>"
    assert all(got[t].roles == [] and got[t].rendered == "" for t in (None, "", "\n \n"))


def test_words_before_a_colon_stay_unless_somebody_speaks():
    """Made-up answers with labelled parts, alone and within a chat."""
    model = transcripts.default_model()
    answer = "Like this.\nNote: use butter.\nStep 1: mix.\nExample: two eggs.\nAnswer: 42"
    assert [text for _, text in transcripts.parse(answer, model)] == [answer]
    chat = f"User: How do I bake it?\nAssistant: {answer}\nNote: let it cool.\nUser: Thanks"
    assert transcripts.parse(chat, model) == [("user", "How do I bake it?"), ("assistant", f"{answer}\nNote: let it cool."), ("user", "Thanks")]


def test_roles_behind_unknown_names():
    """Made-up chats between people whose names the model has never seen."""
    rng, model, right, total = random.Random(6), transcripts.default_model(), 0, 0
    asks = ["Is the shop open today?", "Can you help me with my order?", "What does it cost?", "And how long does it take?"]
    answers = ["It is open until six, and on Sundays until noon.", "Of course. Please tell me the number that you find on the receipt.", "It costs twelve, with the delivery included in the price."]
    for _ in range(200):
        user, helper = rng.sample(["Zoe", "Carl", "Ines", "Yusuf", "Lea", "Tom"], 2)
        turns = [("user", user, rng.choice(asks)) if i % 2 == 0 else ("assistant", helper, rng.choice(answers)) for i in range(rng.randint(2, 7))]
        found = transcripts.parse("\n".join(f"{name}: {text}" for _, name, text in turns), model)
        assert all(text in "\n".join(t for _, t in found) for _, _, text in turns)
        right, total = right + ([r for r, _ in found] == [r for r, _, _ in turns]), total + 1
    assert right / total >= 0.9


def test_empty_tables_give_empty_results(spark, rows):
    none = frame(spark, rows).limit(0)
    for result in (
        exact_duplicates.duplicate_groups(none), exact_duplicates.drop_duplicates(none), near_duplicates.near_duplicate_groups(none),
        near_duplicates.drop_near_duplicates(none), mixing.mix_sources(none), packing.pack_documents(none, RANKS),
        embedding_duplicates.embedding_duplicate_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert result.count() == 0


def test_null_ids_and_repeated_rows(spark):
    docs = frame(spark, [(None, "a b c", "s"), (None, "a b c", "s"), (5, "a b c", "s"), (6, None, None), (6, None, None)])
    kept = exact_duplicates.drop_duplicates(docs)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(5, "a b c"), (6, None)]
    assert near_duplicates.near_duplicate_groups(docs).count() == 5
    assert packing.pack_documents(docs, RANKS).count() == 5
    assert mixing.mix_sources(docs).agg(F.sum("size")).first()[0] == 9


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 1024
