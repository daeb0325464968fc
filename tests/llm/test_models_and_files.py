"""Tokens, packing, archives, urls, vectors and toxicity on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import io
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import nearest, packing, toxicity, url_filter, warc
from clicklens.llm.sentencepieces import PieceModel, decode_texts, encode_texts
from clicklens.llm.tokens import encoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "  two  spaces ", "plain words here", "Ünïcode 日本語 🙂", "a\0b\tc\n", "x" * 5000, "<|endoftext|> <s>", "the " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, length int")


def test_pieces_are_those_of_the_library(spark, docs):
    import sentencepiece

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library, own, pick = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel(path), random.Random(2)
    for _ in range(2000):
        text = "".join(pick.choices("aeinst  \t\n.,é日🙂THQ01", k=pick.randint(0, 120)))
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text).tolist()) == text
    # A long text is searched as a stream.
    assert own.encode("abcab" * 500).tolist() == library.encode("abcab" * 500)
    rows = decode_texts(encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_a_special_token_in_a_text_is_one_id():
    from tokenizers import Tokenizer

    text = "one <|endoftext|> two<|endoftext|><|endoftext|>\n three <|endoftext|"
    ids = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert ids.count(50256) == 3
    assert encoder(f"{TOKENIZERS}/byte_bpe_50k.tiktoken").encode(text).tolist() == ids


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(ODD_TEXTS)}
    rows = packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.tiktoken", size=256).collect()
    sequences, seen = collections.defaultdict(list), collections.Counter()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == seen[row.doc_id]
        assert zlib.crc32(ids[row.doc_id][row.start:row.start + row.length]) == row.ids_crc32
        assert row.length == 256 or row.piece == 0
        seen[row.doc_id] += row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    assert seen == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256


@pytest.mark.parametrize("n", [0, 1, 50, 20_000])
def test_sequences_are_nearly_full(n):
    lengths = np.clip(np.exp(np.random.default_rng(3).normal(6, 1, n)).astype(int), 1, 2048)
    histogram = np.bincount(lengths, minlength=2049)
    slots = packing.plan_sequences(histogram)
    assert (np.bincount(slots[:, 0], weights=slots[:, 1], minlength=2049) == histogram).all()
    used = int((slots[:, 1] + slots[:, 2]).max(initial=0))
    assert used <= math.ceil(lengths.sum() / 2048) * 1.02 + 1


def test_archives_give_every_page_back(spark):
    long = "<p>é</p>" * 40
    pages = [(5, "http://a/", long), (3, "http://b/\n", long), (9, None, long), (7, "u", "short"), (8, "u", "short"), (4, "v", None), (6, "w", "x" * 3_000_000)]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {int(r.record_id.split(":")[-1]): r for r in rows}
    assert len(rows) == len(got) == len(pages)
    for page, _, html in pages:
        payload, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.refers_to == ("urn:page:3" if page in (5, 9) else None)
        assert row.record_type == ("revisit" if page in (5, 9) else "response")
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_normaliser_gives_each_record_a_member():
    records = [b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % n + b"y" * n + b"\r\n\r\n" for n in (0, 10, 2_500_000)]
    # Whole-file gzip, here of two members that end within a record.
    whole, out = b"".join(records), io.BytesIO()
    source = io.BytesIO(b"".join(zlib.compress(part, wbits=31) for part in (whole[:80], whole[80:])))
    index = list(warc.normalise_stream(source.read, out.write))
    members = [out.getvalue()[r["offset"]:r["offset"] + r["length"]] for r in index]
    assert [zlib.decompress(m, 31) for m in members] == records


def test_urls_are_divided_and_judged(spark):
    urls = [None, "no scheme", "HTTP://News.Example.NET/en/x?q#f", "http://a.example.net", "http://b.net/", "x://notnet/", "http://free-casino.shop/win"]
    urls += [f"http://garden{i}.shop/plants" for i in range(20)] + ["http://casinowin.shop/free"]
    rules = {"net/": "block", "example.net/en/": "allow"}
    df = spark.createDataFrame([(i, u, "<title>garden plants casino win free</title>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge_urls(df, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(6)] == [
        ("", "", None), ("", "", None), ("news.example.net", "/en/x", "example.net/en/"),
        ("a.example.net", "", None), ("b.net", "/", "net/"), ("notnet", "/", None),
    ]
    assert got[2].verdict == "allow" and got[4].verdict == "block"
    assert got[len(urls) - 1].verdict == "block" and got[10].verdict == "allow"
    costs = {"cheap": 1.0, "pills": 1.0, "che": 3.0, "app": 3.0}
    assert url_filter.split_words("cheappills", costs, 10.0) == ["cheap", "pills"]


def test_rare_words_of_a_large_table_divide_hosts(spark):
    many = spark.range(120_000).select(F.concat(F.lit("word"), "id").alias("word"), F.lit(5).cast("long").alias("count"))
    counts = many.union(spark.createDataFrame([("quill", 1), ("ember", 1)], "word string, count long"))
    urls = spark.createDataFrame([(1, "quillember.net", "/ember/")], "page_id long, host string, path string")
    assert url_filter.segment_urls(urls, counts).first().words == ["quill", "ember", "net", "ember"]


def test_words_beside_digits_and_signs_of_a_path_are_found(spark):
    counts = spark.createDataFrame([("casino", 5), ("poker", 5), ("tips", 5), ("pills", 5)], "word string, count long")
    urls = spark.createDataFrame([(1, "a.net", "/casino24/poker+tips/20%20pills")], "page_id long, host string, path string")
    assert url_filter.segment_urls(urls, counts).first().words == ["a", "net", "casino", "poker", "tips", "pills"]


def test_nearest_vectors_match_brute_force(spark):
    numbers = np.random.default_rng(4).integers(-9, 9, (400, 6)).astype(float)
    numbers[100:250] = numbers[0]  # one vector has many copies
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)]
    odd = [(900, None), (901, [float("nan")] * 6), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [1.0])]
    df = spark.createDataFrame(rows + odd, "id long, e array<double>").select("id", nearest.scaled(F.col("e"), 4).alias("v"))
    got = collections.defaultdict(list)
    for r in nearest.top_k(df, df.where("id % 7 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = (4 * numbers).astype(int)
    for query in range(0, 400, 7):
        scores = whole @ whole[query]
        order = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        assert got[query] == [(i, int(scores[i])) for i in order]
    assert len(got) == len(range(0, 400, 7))


@pytest.mark.parametrize(("count", "size"), [(12, 2e6), (60, 2e6), (60, 3.0)])
def test_few_large_and_opposite_vectors_are_all_found(spark, count, size):
    whole = np.random.default_rng(7).integers(1, int(size), (count, 5)) * np.where(np.arange(count) % 2, -1, 1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole.astype(float))], "id long, v array<double>")
    rows = nearest.top_k(df, df, 20).orderBy("query_id", "rank").collect()
    scores = whole.astype(np.int64) @ whole.T.astype(np.int64)
    want = []
    for query in range(count):
        order = [int(i) for i in np.lexsort((np.arange(count), -scores[query])) if i != query][:20]
        want += [(query, rank, i, int(scores[query, i])) for rank, i in enumerate(order, start=1)]
    assert [tuple(r) for r in rows] == want
    assert nearest.top_k(df.limit(0), df.limit(0), 20).count() == 0


def test_automaton_allows_one_edit():
    automaton = toxicity.TermAutomaton(["horrible", "bad"])
    words = ["horrible", "horribly", "horible", "horrrible", "hxrrible", "hxrrxble", "bad", "bads", "bed", "orrible", "kind"]
    text = " ".join(words) + " "
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(int)
    ends = np.flatnonzero(codes == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    assert automaton.closest(codes, starts, ends).tolist() == [0, 1, 1, 1, 1, 2, 0, 0, 2, 2, 2]


def test_toxicity_is_learnt_and_quotations_count_apart(spark):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]
    # Made-up texts; the made-up term "zorkful" marks the toxic ones.
    texts = [(i, " ".join(pick.choices(words, k=60)) + (" zorkful " + pick.choice(words) if i % 5 == 0 else "")) for i in range(500)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 1).otherwise(0).alias("toxic")).where("doc_id < 400")
    model = toxicity.fit_toxicity(docs, labels)
    assert any("zorkful".startswith(t) for t in model.terms)
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, model, ["doc_id"], "score").collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 500))
    assert scores[900] == scores[901] < 0.5
    plain, quoted = model.features(["you zorkful thing", 'he said "zorkful" twice'])
    assert plain[0] > 0 == plain[2] and quoted[2] > 0 == quoted[0]
    none = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert none.terms == [] and toxicity.with_toxicity(docs, none, ["doc_id"]).where("toxicity >= 0.5").isEmpty()
