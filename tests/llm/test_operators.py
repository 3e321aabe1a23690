"""Operators for training text against the libraries they must agree with and brute-force versions.

All rows are made up for these tests, secrets and web pages included.
"""

from __future__ import annotations

import collections
import glob
import hashlib
import html
import math
import os
import random
import re
import string
import time
import zlib

import numpy as np
import pytest

from tidewise.llm import html_blocks, secrets
from tidewise.llm.components import connected_components
from tidewise.llm.grid_join import similar_embeddings
from tidewise.llm.jobs import PIECES_VOCABULARY, WORDS_VOCABULARY, vocabulary
from tidewise.llm.language import fit_languages, identify_languages
from tidewise.llm.near_duplicates import near_duplicates, prefix_length
from tidewise.llm.packing import pack_documents, vector_best_fit
from tidewise.llm.pieces import decode_pieces, encode_pieces
from tidewise.llm.quality import judge_quality
from tidewise.llm.tokens import count_tokens
from tidewise.llm.word_model import fit_word_model, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_tokens string, score string, spans string, nodes int, tile int"


def _prose(seed: int, words: int, letters: str = "aeioulmnrst") -> str:
    rand = random.Random(seed)
    common = ["".join(rand.choices(letters, k=rand.randint(2, 7))) for _ in range(400)]
    return " ".join(common[int(400 * rand.random() ** 2)] + rand.choice(["", "", "", ",", ".\n"]) for _ in range(words))


def _odd_texts() -> list[str | None]:
    long = _prose(1, 60_000)
    return [None, "", " \n\t ", "one", "Two words", long, long, "x" * 50_000, "日本語 テキスト 🎉 ▁x  y", "a b é é",
            "<|endoftext|> A<|ENDOFTEXT|>b", "\n\nIt's 5, ok.\r\n  fine , .", _prose(2, 300), _prose(2, 300) + " more"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 3 else None, "a", "b", "c", 1, 2) for i, t in enumerate(_odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


@pytest.mark.parametrize("name", [WORDS_VOCABULARY, PIECES_VOCABULARY, "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(docs, nothing, name):
    path = vocabulary(name)
    found = _by_id(count_tokens(docs, path, limit=1000, batch_bytes=5_000))
    if name.endswith(".model"):
        import sentencepiece
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer
        encode = lambda t: Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids
    for i, text in enumerate(_odd_texts()):
        n = len(encode(text or ""))
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 1000)
    assert count_tokens(nothing, path).count() == 0


def test_pieces_equal_the_library_and_decode_back(docs, nothing):
    import sentencepiece
    path = vocabulary(PIECES_VOCABULARY)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs, path, decode=True)
    found, decoded = _by_id(encoded), _by_id(decode_pieces(encoded, path))
    for i, text in enumerate(_odd_texts()):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["decoded"] == decoded[i]["text"] == library.decode(ids)
    assert encode_pieces(nothing, path).count() == 0


def test_packing_keeps_every_token_once(docs, nothing):
    from tokenizers import Tokenizer
    path, size = vocabulary(WORDS_VOCABULARY), 512
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, max_tokens=size).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(_odd_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        parts = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [(p["piece"], p["start"]) for p in parts] == [(k, k * size) for k in range(math.ceil(len(ids) / size))]
        for p in parts:
            own = ids[p["start"]:p["start"] + p["length"]]
            assert len(own) == p["length"] and zlib.crc32(own.tobytes()) == p["ids_crc32"]
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    assert len(by_sequence) <= sum(r["length"] for r in rows) / size + 1
    assert pack_documents(nothing, path).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_all_capacities(rule):
    lengths = -np.sort(-np.random.default_rng(3).integers(1, 100, 3000))
    bins, offsets = vector_best_fit(lengths, (100, 4, 3500.0), rule=rule)
    alone = lengths**2 > 3500
    for b in range(bins.max() + 1):
        own = bins == b
        assert lengths[own].sum() <= 100 and own.sum() <= 4
        assert (lengths[own] ** 2).sum() <= 3500 or alone[own].all() and own.sum() == 1
        assert sorted(offsets[own]) == [0, *np.cumsum(lengths[own][np.argsort(offsets[own])])[:-1]]


def test_word_model_gives_a_distribution_and_the_exact_base(spark, docs, nothing):
    train = docs.where("doc_id % 2 = 0")
    found = _by_id(score_texts(docs, *fit_word_model(train)))
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    counts = collections.Counter()
    for i, text in enumerate(_odd_texts()):
        if i % 2 == 0:
            counts.update([*WORD.findall(lower(text)), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(_odd_texts()):
        own = [*WORD.findall(lower(text)), None]
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    # all that can follow a text's start, an unknown word included, has probability 1 together
    vocabulary_, model = fit_word_model(spark.createDataFrame([("a b a c",), ("b a b",), ("a a b b c",), ("d",)], "text string"))
    ends = [r["score"] for r in score_texts(spark.createDataFrame(
        [(0, "")], "doc_id long, text string"), vocabulary_, model).collect()]
    from tidewise.llm.word_model import END, _pairs, tokens
    import pyarrow as pa
    shares = [10 ** ends[0]]
    for word in ["a", "b", "c", "d", "unknown"]:
        keys, _ = _pairs(tokens(pa.array([word]))[0], vocabulary_)
        shares.append(10 ** model.log_probabilities(keys)[0])
    assert END and sum(shares) == pytest.approx(1)
    empty = fit_word_model(nothing)
    assert {r["score"] for r in score_texts(docs, *empty).collect()} == {0.0}
    assert score_texts(nothing, *empty).count() == 0


def test_word_model_looks_two_words_back(spark):
    # "b" is followed as often by "c" as by "d"; only the word before it tells which
    train = spark.createDataFrame([("a b c",), ("x b d",)] * 20, "text string")
    texts = spark.createDataFrame([(0, "a b c"), (1, "a b d"), (2, "x b d"), (3, "x b c")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_texts(texts, *fit_word_model(train)).collect()}
    assert score[0] > score[1] + 0.5 and score[2] > score[3] + 0.5


def test_word_model_leaves_no_shuffle_files(spark):
    place = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp")
    known = set(glob.glob(f"{place}/blockmgr-*/*/shuffle_*"))
    kept = spark.range(9).repartition(3)
    assert len(kept.collect()) == 9
    others = set(glob.glob(f"{place}/blockmgr-*/*/shuffle_*")) - known
    assert others  # an ordinary query's files stay, and are where this test looks
    fit_word_model(spark.createDataFrame([("a b c",), ("x b d",)] * 20, "text string"))
    for _ in range(50):  # they are removed in the background
        left = set(glob.glob(f"{place}/blockmgr-*/*/shuffle_*")) - known - others
        if not left:
            break
        time.sleep(0.2)
    assert not left
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_quality_counts_and_odd_wording(spark, docs, nothing):
    found = _by_id(judge_quality(docs))
    for i, text in enumerate(_odd_texts()):
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(*(words[k:] for k in range(5))))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["n_symbols"] == len(re.findall("[#*$%&|<>]", text or ""))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r["kept"] and r["base_failed"])
    assert judge_quality(nothing).count() == 0
    noise = " ".join("".join(random.Random(k).choices("bcdfghjkpqvwxz0123456789", k=9)) for k in range(200))
    rows = [(i, _prose(i, 200), "xx") for i in range(150)] + [(999, noise, "xx")]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(999) and all(kept.values())


def test_quality_rejects_words_in_random_order(spark):
    # made-up sentences of a fixed order of parts of speech
    parts = [_prose(k, 400, "aeioulmnrst").replace(",", "").replace(".", "").split()[:25] for k in range(6)]
    rand, rows = random.Random(8), []
    for i in range(300):
        words = [rand.choice(part) for _ in range(30) for part in parts]
        if i % 30 == 7:
            rand.shuffle(words)
        rows.append((i, " ".join(words), "xx"))
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {i for i in range(300) if i % 30 == 7}


def test_languages_on_held_out_texts(spark, docs, nothing):
    letters = {"one": "aeioulmnrst", "two": "aouzkwyjbdg", "three": "éèçàoinrtlu"}
    rows = [(i, _prose(i, 5 + i % 60, letters[name]), name) for i, name in enumerate(list(letters) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(table.where("doc_id % 4 <> 2"))
    found = _by_id(identify_languages(table, model))
    held = [i for i, _, _ in rows if i % 4 == 2]
    assert np.mean([found[i]["lang_pred"] == rows[i][2] for i in held]) > 0.95
    assert np.mean([found[i]["accepted"] for i in held]) > 0.95
    odd = _by_id(identify_languages(docs, model))
    for i, text in enumerate(_odd_texts()):
        assert (odd[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= odd[i]["score"] <= 1
    assert fit_languages(nothing) is None
    assert {r["lang_pred"] for r in identify_languages(docs, None).collect()} == {"und"}


def test_texts_in_an_unknown_language_are_rejected(spark):
    letters = {"one": "aeioulmnrst", "two": "aouzkwyjbdg", "three": "éèçàoinrtlu"}
    rows = [(i, _prose(i, 20 + i % 60, letters[name]), name) for i, name in enumerate(list(letters) * 100)]
    rows += [(1000 + i, "A.", name) for i, name in enumerate(letters)]  # one odd text must not set the limit
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = _by_id(identify_languages(table, fit_languages(table.where("lang <> 'two' and doc_id % 4 <> 2"))))
    accepted = {name: np.mean([found[i]["accepted"] for i, _, lang in rows[:300] if lang == name and i % 4 == 2]) for name in letters}
    assert accepted["two"] < 0.05 and accepted["one"] > 0.9 and accepted["three"] > 0.9


def test_numbers_leave_the_text_beside_them():
    import pyarrow as pa

    from tidewise.llm.language import trigram_counts
    with_year, without, key = trigram_counts(pa.array(["这座城市在2019年举办了比赛", "这座城市在 年举办了比赛", "a1b2-c3"]), 4096)
    assert (with_year == without).all() and with_year.sum() > 20 and not key.sum()


def test_near_duplicates_against_all_pairs(spark, docs, nothing):
    rand, texts = random.Random(5), []
    for k in range(40):
        words = _prose(100 + k, rand.randint(4, 150)).split()
        for _ in range(rand.randint(1, 8)):
            own = words[:]
            for _ in range(rand.randint(0, 3)):
                own[rand.randrange(len(own))] = str(rand.random())
            texts.append(" ".join(own))
    texts += ["", None, "one", "One", *_odd_texts()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root, links = list(range(len(sets))), [0] * len(sets)
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = _by_id(near_duplicates(table))
    assert [(found[i]["n_links"], found[i]["component_id"]) for i in range(len(sets))] == list(zip(links, root))
    assert near_duplicates(nothing).count() == 0


def test_links_of_long_near_copies_count_once(spark):
    # two texts that need two tiles, with ids that are dealt to the same one
    ids = [r["id"] for r in spark.range(20).where("pmod(xxhash64(id), 2) = 0").limit(2).collect()]
    text = " ".join(map(str, range(210_000)))
    table = spark.createDataFrame([(ids[0], text), (ids[1], text + " end")], "doc_id long, text string")
    assert {r["n_links"] for r in near_duplicates(table).collect()} == {1}


def test_prefixes_reach_the_target_recall():
    length = prefix_length(24, 0.8, 0.999)
    assert 1 - (1 - 0.8**length) ** 24 >= 0.999 > 1 - (1 - 0.8 ** (length + 1)) ** 24


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(300, 300), (201, 200), (200, 201)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}


def test_embedding_links_against_all_pairs(spark):
    rand = np.random.default_rng(0)
    centres = rand.normal(size=(20, 16))
    vectors = [(centres[rand.integers(20)] + rand.normal(size=16) * rand.choice([0.03, 0.08])) * rand.uniform(0.1, 9) for _ in range(600)]
    rows = [(i, i % 2, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000, 0, rows[0][2], 0), (1001, None, rows[0][2], 0), (1002, 0, None, 0), (1003, 0, [0.0] * 16, 0),
             (1004, 0, [float("nan")] * 16, 0), (1005, 0, [1.0, None], 0), (1006, 0, [], 0), (1007, 0, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, copies int")
    found = _by_id(similar_embeddings(table.unionAll(table.limit(5)), block_rows=64))
    root, links = {r[0]: r[0] for r in rows}, collections.Counter()
    usable = [(i, label, np.array(v) / np.linalg.norm(v)) for i, label, v, _ in rows[:601]]
    for a, label, u in usable:
        for b, other, v in usable:
            if b < a and label == other and u @ v >= 0.98:
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    assert {i: (r["n_links"], r["component_id"]) for i, r in found.items()} == {i: (links[i], root[i]) for i in root}
    assert sum(links.values()) > 1000
    assert similar_embeddings(table.limit(0)).count() == 0


def test_secrets_and_their_redaction(spark, docs, nothing):
    rand = random.Random(3)
    drawn = "".join(rand.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=40))
    texts = ["token: password = abcdefghijklmnop", "😀 Secret='aB3.aB3.aB3.' é AKIAABCDEFGHIJKLMN", "short AKIA123 deadbeef",
             f"blob {drawn} end", "1a1a1a1a1a1a1a1a1a1a1a1a1a1aZZZZZZ", "api_key=0123456789abcdef0123, 0123456789abcdef", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(table)
    spans = {r["doc_id"]: [(secrets.KINDS[s["rank"]], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert spans[0] == spans[2] == spans[6] == spans[7] == []
    assert spans[1] == [("assign", 2, 22), ("access", 26, 44)]
    assert spans[3] == [("random", 5, 45)]
    assert spans[5] == [("assign", 0, 28), ("hex", 8, 28), ("hex", 30, 46)]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(table, found).collect()}
    assert clean[5] == "[secret], [secret]" and clean[3] == "blob [secret] end" and clean[7] is None
    assert clean[1] == "😀 [secret]' é [secret]"
    assert secrets.find_secrets(docs).count() == len(_odd_texts())
    assert secrets.find_secrets(nothing).count() == 0


def test_ordinary_levels_follow_the_step_up_rule():
    counts = [(4, 100, 5), (4, 12, 5), (4, 3, 90)]
    assert secrets.ordinary_levels(counts, 0.05) == {4: 100}
    assert secrets.ordinary_levels([(4, 0, 50)], 0.05) == {}


def _page(article: list[str], k: int) -> str:
    paragraphs = "".join(f"<p>{html.escape(x)}" for x in article[1:])
    return (f"<html><head><title>{article[0]}</title><script>var a='<p>x</p>';</script></head><body><nav><ul><li><a href=x>Home</a>"
            f"<li><a>News {k}</a></ul></nav><div class='ad'>{_prose(k + 900, 9)}</div><article><h1>{article[0]}</h1>{paragraphs}"
            f"</article><div class=comments><p>{_prose(k + 500, 20)}</p></div><footer>&copy; {k}</footer></body></html>")


def test_articles_are_taken_out_of_pages(spark):
    articles = [[" ".join(_prose(100 * k + i, 5 + 20 * (i > 0)).split()) for i in range(2 + k % 5)] for k in range(120)]
    rows = [(k, f"u{k}", _page(a, k), "x") for k, a in enumerate(articles)] + [(900, None, None, "x"), (901, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    labeller = html_blocks.fit_labeller(pages.where("page_id < 60 or page_id >= 900"))
    found = _by_id(html_blocks.extract_articles(pages, labeller))
    right = [found[k]["text"] == " ".join(a) for k, a in enumerate(articles) if k >= 60]
    assert np.mean(right) > 0.95
    assert found[900]["text"] == found[901]["text"] == ""
    assert html_blocks.extract_articles(pages.limit(0), html_blocks.fit_labeller(pages.limit(0))).count() == 0


def test_blocks_of_broken_markup():
    found = html_blocks.blocks("a<b>b</b><br>c &amp; &eacute;<!-- x --><p>d<p>e</div></p><script>no</script><style>never closed")
    assert [text for _, text, _ in found] == ["ab c & é", "d", "e"]


def test_blocks_after_an_open_head_and_an_empty_drawing():
    found = html_blocks.blocks("<html><head><meta charset=utf-8><title>no</title><style>p{}</style><body><p>a<svg width='1'/>b"
                               "<p>c<svg><path d='M0'/><text>no</text></svg>d")
    assert [(path, text) for path, text, _ in found] == [(("html", "body", "p"), "a b"), (("html", "body", "p"), "c d")]


def test_digests_are_of_little_endian_ids(spark):
    from tidewise.llm import jobs
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary(PIECES_VOCABULARY))
    found = _by_id(jobs.piece_round_trip(spark, data))
    for r in spark.read.parquet(f"{data}/documents.parquet").limit(20).collect():
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert found[r["doc_id"]]["n_tokens"] == len(ids)
        assert found[r["doc_id"]]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[r["doc_id"]]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_random_letters_are_secrets_and_long_words_are_not(spark):
    rand = random.Random(5)
    keys = ["".join(rand.choices(string.ascii_letters, k=32)) for _ in range(50)]  # made up
    words = ["Donaudampfschifffahrtsgesellschaft", "incomprehensibilities", "Rechtsschutzversicherungsgesellschaften",
             "a-very-long-name-of-some-page", "counterrevolutionaries/electroencephalographs", "ANTIDISESTABLISHMENTARIANISM"] * 20
    rows = [(i, f"see {x} there") for i, x in enumerate(keys + words)]
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(len(found[i]) == 1 for i in range(50)) >= 45
    assert not any(found[i] for i in range(50, len(rows)))
