"""Corpus operators on small rows made up for the tests, against plain-Python versions.

``ODD`` holds nulls, empty and repeated texts and a long one; ``extra`` columns clash with names
that the operators use.
"""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import (
    html_templates,
    language_id,
    near_duplicates,
    nearest_codes,
    packing,
    personal_data,
    piece_codec,
    quality_rules,
    toxicity,
    url_trust,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 9))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


ODD = [None, "", " \n\t", "one", "One TWO", "a b c", "été über 漢字 \U0001f600", "x" * 300, "same line\nsame line\n\nother", prose(5_000, 1)]
ODD += ["same line\nsame line\n\nother", "it's 3.5%, isn't it? <|endoftext|>"]
SCHEMA = "doc_id bigint, text string, lang string, source string, id string, kept int, host string"


def frame(spark, texts):
    rows = [(k, text, None if k % 5 == 0 else "en", None if k % 7 == 0 else "web", "x", 1, "y") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text: str | None, n: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD)
    for group in range(12):
        base = prose(60, 100 + group).split()
        for copy in range(group + 1):
            texts.append(" ".join([*base[: 60 - copy % 7], *prose(copy % 5, copy).split()]))
    sets, parent = [shingles(text, 3) for text in texts], list(range(len(texts)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    got = near_duplicates.near_duplicate_groups(frame(spark, texts), "doc_id", "text", 3, 85)
    assert {row.id: (row.n_shingles, row.component) for row in got.collect()} == {k: (len(sets[k]), root(k)) for k in range(len(texts))}


def test_near_duplicates_in_a_large_family_are_all_found(spark):
    # Texts of one form; each is close enough to one other only, and shares its buckets with many.
    form, texts = [f"form{k}" for k in range(90)], []
    for pair in range(250):
        both = [f"both{pair}x{k}" for k in range(5)]
        texts += [" ".join([*form, *both, *[f"own{pair}x{side}x{k}" for k in range(5)]]) for side in (0, 1)]
    got = near_duplicates.near_duplicate_groups(frame(spark, texts), "doc_id", "text", 1, 90)
    assert {row.id: row.component for row in got.collect()} == {k: k // 2 * 2 for k in range(len(texts))}


def test_two_thousand_near_copies_match_brute_force(spark):
    # Copies of one text with a few words changed; some are alike enough only to some of the others.
    rng, base = random.Random(9), prose(150, 500).split()
    texts = []
    for _ in range(2_000):
        copy = list(base)
        for place in rng.sample(range(150), rng.randint(1, 7)):
            copy[place] = rng.choice(VOCABULARY)
        texts.append(" ".join(copy))
    names: dict = {}
    sets = [{names.setdefault(s, len(names)) for s in shingles(text, 3)} for text in texts]
    matrix = np.zeros((len(texts), len(names)), np.float32)
    for k, own in enumerate(sets):
        matrix[k, list(own)] = 1
    shared, sizes = matrix @ matrix.T, matrix.sum(1)
    linked = 100 * shared >= 85 * (sizes[:, None] + sizes[None, :] - shared)
    component = np.arange(len(texts))
    while (least := np.where(linked, component[None, :], len(texts)).min(1)).tolist() != component.tolist():
        component = least
    got = near_duplicates.near_duplicate_groups(frame(spark, texts), "doc_id", "text", 3, 85)
    assert {row.id: row.component for row in got.collect()} == dict(enumerate(component.tolist()))
    assert 1 < len(set(component.tolist())) < 1_000


def test_one_document_of_each_group_stays_whatever_repeats(spark):
    docs = frame(spark, ODD)
    left = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id < 6")))
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == [k for k in range(len(ODD)) if k != 10]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_pairs_are_confirmed_with_one_shuffle_of_the_sets(spark, tmp_path):
    rows = [(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5]), (3, [7, 8]), (4, []), (None, [1, 2, 3, 4])]
    spark.createDataFrame(rows, "id bigint, shingles array<bigint>").write.parquet(f"{tmp_path}/sets")
    pairs = spark.createDataFrame([(2, 1), (2, 1), (3, 1), (4, 1), (9, 1), (None, 1)], "id bigint, hub bigint")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_duplicates._confirmed(spark.read.parquet(f"{tmp_path}/sets"), pairs, 80)
        assert [tuple(row) for row in found.collect()] == [(2, 1)]
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rarest_shingles_of_many_sets_take_little_memory(spark):
    sizes, counts = np.tile([0, 300, 700], 2_000), np.arange(1 << near_duplicates.CELL_BITS) % 7
    limits = np.concatenate(([0], np.cumsum(sizes)))
    shingles = near_duplicates.words.mix(np.arange(limits[-1], dtype=np.uint64)).view(np.int64)
    sets = near_duplicates.words.ragged(shingles, limits)
    rarest = near_duplicates._rarest(80, counts).func
    tracemalloc.start()
    found = rarest(sets)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 30_000_000
    assert found.equals(pa.concat_arrays([rarest(sets.slice(k, 1)) for k in range(len(sets))]))


def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack(frame(spark, ODD), "doc_id", "text", packing.tokenizer_text(path), length=64).collect()
    for k, text in enumerate(ODD):
        own = sorted((row for row in pieces if row.id == k), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    at = 0
    for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        assert row.sequence_id * 64 + row.offset == at and row.offset + len(row.ids) // 4 <= 64
        at += len(row.ids) // 4


def test_words_around_every_letter_get_the_tokenizers_ids():
    own = packing.WordTokens(packing.tokenizer_text(tokenizer("word_bpe_49k.json")))
    for letter in filter(str.isalpha, map(chr, range(128, 0x110000))):
        for word in (f"a{letter}b", f"X{letter}{letter}."):
            assert np.frombuffer(own[word], "<u4").tolist() == own.full.encode(word, add_special_tokens=False).ids, word


def test_words_seen_before_are_not_tokenized_again(monkeypatch):
    own = packing.WordTokens(packing.tokenizer_text(tokenizer("word_bpe_49k.json")))
    texts = pa.array([" ".join("".join(letters) for letters in itertools.product("abcdefghijklmnopqrstuvw", repeat=4))])
    ids, limits = own.encode(texts, 1)
    monkeypatch.setattr(packing.WordTokens, "_letters", None)
    again, same = own.encode(texts, 1)
    assert (ids == again).all() and (limits == same).all()


def test_piece_spans_cover_the_source_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    model = piece_codec.model_bytes(tokenizer("piece_bpe_32k.model"))
    plain = SentencePieceProcessor(model_proto=model)
    got = frame(spark, ODD).select("doc_id", piece_codec.encode_column("text", model, 2).alias("p"))
    for row in got.select("doc_id", "p.*", piece_codec.decode_column("p.ids", model).alias("back")).collect():
        text = ODD[row.doc_id] or ""
        assert row.ids == plain.encode(text, add_eos=True) and row.back == plain.decode(row.ids)
        assert row.starts[0] == 0 and row.ends[-1] == len(text.encode()) and row.starts[1:] == row.ends[:-1]


def test_digests_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = piece_codec.model_bytes(tokenizer("piece_bpe_32k.model"))
    plain = SentencePieceProcessor(model_proto=model)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = frame(spark, ODD)
    rows = piece_codec.digests(docs.union(docs), "doc_id", "text", model, 2).collect()
    for row in rows:
        ids = plain.encode(ODD[row.id] or "", add_eos=True)
        assert row[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(plain.decode(ids)), len((ODD[row.id] or "").encode()))
    assert sorted(row.id for row in rows) == sorted(2 * list(range(len(ODD))))
    assert piece_codec.digests(docs.limit(0), "doc_id", "text", model).count() == 0


def test_character_map_matches_the_library():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    characters = piece_codec.CharacterMap(spec.precompiled_charsmap)
    for text in ["ＡＢ ① ﬁne", "é　b", "½² 漢", "plain"]:
        new, source = characters.normalise(text.encode())
        assert new.decode() == library.normalize(text).replace("▁", " ").strip() and source[-1] == len(text.encode()) and len(source) == len(new) + 1


def test_text_counts_match_plain_python():
    texts = [*ODD, "a b c d e a b c d e f", "p q r s t u\np q r s t u"]
    for text, *got in zip(texts, *quality_rules.text_counts(pa.array(texts, pa.string())), strict=True):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(5)} if len(windows) < 99 else set()
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert got == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), len(lines)]


def test_adaptive_rules_drop_the_outliers_of_their_group(spark):
    texts = [prose(80, k) for k in range(300)] + [prose(40, k).replace(" ", " ## %% ") for k in range(10)] + [None]
    got = {row.id: row for row in quality_rules.adaptive_quality(frame(spark, texts), "doc_id", "text", "lang", "source").collect()}
    assert all(got[k].kept for k in range(300)) and not any(got[k].kept for k in range(300, 311)) and got[310].base_failed


def test_toxic_words_raise_the_score_of_unseen_texts(spark):
    texts = [prose(60, k) + (" you vile beast " if k % 5 == 0 else " ") + prose(60, k + 1000) for k in range(400)]
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels, "doc_id", "text", "toxic")
    got = {row.doc_id: row.s.score for row in docs.select("doc_id", toxicity.score_column("text", model).alias("s")).collect()}
    assert all((got[k] >= 0.5) == (k % 5 == 0) for k in range(300, 400)) and got[400] == got[401] < 0.3
    none = toxicity.fit(docs, labels.limit(0), "doc_id", "text", "toxic")
    assert {row.s.score for row in docs.select(toxicity.score_column("text", none).alias("s")).collect()} == {0.0}


def test_every_labelled_text_is_counted(spark):
    # One made-up word in each text; only the few texts for the curve may keep theirs to themselves.
    own = ["w" + "".join("abcdefghij"[int(c)] for c in str(k)) for k in range(20_000)]
    docs = spark.createDataFrame([(k, f"{word} text") for k, word in enumerate(own)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    assert toxicity.fit(docs, labels, "doc_id", "text", "toxic").known > 15_000


def test_language_weighs_text_declaration_and_host(spark):
    english, german = "the house and the garden of this old town", "das Haus und der Garten in dieser alten Stadt"
    rows = [(k, english if k % 2 else german, "en" if k % 2 else "de", "a.uk" if k % 2 else "b.de") for k in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, "en", None), (61, "abcd", None, "b.de"), (62, english, "de", None)], "doc_id bigint, text string, lang string, host string")
    model = language_id.fit(docs, "text", "lang")
    found = language_id.with_language(docs, model, F.col("text"), F.col("lang"), F.col("host"))
    got = {row.doc_id: row.found_language for row in found.collect()}
    assert all(got[k].language == ("en" if k % 2 else "de") and got[k].kept for k in range(60))
    assert (got[60].language, got[60].kept) == ("und", False) and got[61].language == "de" and got[62].language == "en"


def test_trust_follows_links_and_distrust_goes_back(spark):
    link = '<a href="https://{}/x">'.format
    pages = [
        (1, "http://good.org/a", link("Friend.net")), (2, "http://friend.net/", None), (3, "https://bad.com/de/1", ""),
        (4, "http://points-there.com/", link("bad.com") * 3), (5, None, None), (6, "no scheme", ""), (7, "http://x.GOOD.org?q=/a", ""),
    ]
    frame_ = spark.createDataFrame(pages, "id bigint, url string, html string").withColumn("host", F.lit("clash"))
    got = {row.id: row for row in url_trust.judge_urls(frame_, "id", "url", "html", ["good.org/"], ["bad.com/de/"]).collect()}
    assert [got[k].verdict for k in range(1, 8)] == ["allow", "allow", "block", "block", "allow", "allow", "allow"]
    assert (got[7].host, got[7].path, got[7].rule) == ("x.good.org", "", None) and got[2].trust > 0 and got[6].host == ""


def test_distrust_spreads_until_it_settles(spark):
    pages = [(k, f"http://{'ab'[k % 2]}.org/{'bad' if k < 2 else 'x'}", f'<a href="http://{"ba"[k % 2]}.org/">') for k in range(50)]
    got = url_trust.judge_urls(spark.createDataFrame(pages, "id bigint, url string, html string"), "id", "url", "html", [], ["a.org/bad", "b.org/bad"]).collect()
    assert all(row.verdict == "block" and abs(row.distrust - 0.04 / 0.15) < 0.001 for row in got) and len(got) == 50


def test_main_text_leaves_the_template_out(spark):
    page = "<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='x'>Same box</div>{}<footer>f</footer></body>".format
    pages = [(k, "http://h.org/", page(f"<article><h1>T {k}</h1><p>one &amp; <b>two</b>\n three<p>four<div class='ad'>buy</div></article>")) for k in range(3)]
    pages += [(10 + k, "http://d.org/", page(f"<div class='y'><p>Own text {k}</div>")) for k in range(4)] + [(20, None, None), (21, "http://h.org/", "a < b <script>x</p>")]
    got = {row.id: row.text for row in html_templates.main_text(spark.createDataFrame(pages, "id bigint, url string, html string"), "id", "url", "html").collect()}
    assert got[1] == "T 1\none & two three\nfour" and got[12] == "Own text 2" and got[20] == "" and got[21] == "a < b"


@pytest.mark.parametrize(("inner", "text"), [
    ('<span class="share">x</span><p>body</p>', ["body"]),
    ('<p>one <a class="x">two</a> three <span class="ad">buy <b>now</b> here</span>four</p>', ["one two three four"]),
    ('<p>one <span class="ad">buy<p>two', ["one", "two"]),
    ("<p>See the <span class='search'>query</span> word", ["See the query word"]),
    ("<section id='related-work'><p>Earlier work</section><div class='related-posts'>More</div>", ["Earlier work"]),
    ('<p><b>one<p>two</b> <i id="n">three</p>four', ["one", "two three", "four"]),
])
def test_inline_elements_end_at_their_own_tag(inner, text):
    assert [own for _, own in html_templates.blocks(f"<article>{inner}</article>") if own] == text


def test_articles_go_through_the_template_too(spark):
    teaser = "<article><p>Teaser {0}</p></article><div id='post-{0}'><p>Long main text of page {0}</p></div>".format
    boxed = "<main><p>Long main text of page {0}</p><div class='x'>Written by us</div></main><div>On {0}</div>".format
    pages = [(k, f"http://{k % 2}.org/", (boxed if k % 2 else teaser)(k)) for k in range(8)]
    got = {row.id: row.text for row in html_templates.main_text(spark.createDataFrame(pages, "id bigint, url string, html string"), "id", "url", "html").collect()}
    assert got == {k: f"Long main text of page {k}" if k % 2 else f"Teaser {k}\nLong main text of page {k}" for k in range(8)}


def test_layout_names_and_repeated_articles_keep_their_text(spark):
    page = "<div class='{}'><article><p>A long article that two pages carry</article></div><div class='date'>On day {}</div>".format
    pages = [(k, "http://h.org/", page(name, k)) for k, name in enumerate(["content no-sidebar", "has-sidebar"])] + [(2, "http://h.org/", "<article><p>Another text</article>")]
    got = {row.id: row.text for row in html_templates.main_text(spark.createDataFrame(pages, "id bigint, url string, html string"), "id", "url", "html").collect()}
    assert got == {0: "A long article that two pages carry", 1: "A long article that two pages carry", 2: "Another text"}


def main_texts(spark, pages: list[str]) -> list[str]:
    rows = spark.createDataFrame([(k, "http://h.org/", page) for k, page in enumerate(pages)], "id bigint, url string, html string")
    return [row.text for row in html_templates.main_text(rows, "id", "url", "html").orderBy("id").collect()]


def test_a_host_gathers_only_what_its_pages_share(spark):
    pages = [("h", f"<body><div class='y'><p>Same</div><div id='post-x{k}'>Text {k}</div></body>") for k in range(40)]
    shared = html_templates.shared_vectors(spark.createDataFrame(pages, "host string, html string"))
    assert {row.token for row in shared.collect()} == {html_templates.token(*x) for x in [("/body", ""), ("/body/div.y", ""), ("/body/div.y", "Same")]}


def test_a_menu_without_names_belongs_to_the_template(spark):
    page = "<body><ul><li>Home<li>About us</ul><h2>Title {0}</h2><p>Text of page {0}</p><h3>Method</h3><p>More of {0}</p><p>Made by hand</p></body>"
    assert main_texts(spark, [page.format(k) for k in range(5)]) == [f"Title {k}\nText of page {k}\nMethod\nMore of {k}" for k in range(5)]


def test_text_that_moves_between_slots_is_no_template(spark):
    lines = lambda k: [f"First of {k}", f"Second of {k}", f"Third of {k}"]
    pages = [[*lines(k)[: k % 4], "Again", *lines(k)[k % 4 :]] for k in range(8)]
    assert main_texts(spark, ["<body>" + "".join(f"<p>{x}</p>" for x in page) for page in pages]) == ["\n".join(page) for page in pages]


def test_classes_follow_their_occurrence_vectors(spark):
    # Every teaser has the same two lines around its own; pages hold one to three teasers.
    teaser = "<div class='t'><p>Read this</p><p>Item {0}.{1}</p><p>Go on</p></div>".format
    pages = ["<body>" + "".join(teaser(k, i) for i in range(k % 3 + 1)) for k in range(6)]
    vectors = {row.token: row.vector for row in html_templates.shared_vectors(spark.createDataFrame([("h", page) for page in pages], "host string, html string")).collect()}
    box, first, last, body = (vectors[html_templates.token(*x)] for x in [("/body/div.t", ""), ("/body/div.t", "Read this"), ("/body/div.t", "Go on"), ("/body", "")])
    assert box == first == last != body
    assert html_templates.places(pages[0], vectors) == html_templates.places(pages[2], vectors)


def test_copies_of_a_page_and_repeated_articles_keep_their_text(spark):
    page = "<body><article><p>One article that all pages carry</article><div>On day {}</div>".format
    assert main_texts(spark, [page(1)] * 5) == ["One article that all pages carry"] * 5
    assert main_texts(spark, [page(k) for k in range(5)]) == ["One article that all pages carry"] * 5


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 32)).astype(np.float32)
    vectors[5] = vectors[6] = vectors[7]
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)] + [(900, None), (920, [0.0] * 32), (940, [float("nan")] * 32), (0, vectors[0].tolist())]
    found = nearest_codes.nearest(spark.createDataFrame(rows, "vec_id bigint, v array<float>"), "vec_id", "v", "id % 20 = 0", 10).collect()
    exact = vectors.astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(exact, -np.inf)
    hits = sum(row.id in np.argsort(-exact[row.query_id])[:10] for row in found)
    assert len(found) == 450 and hits >= 0.9 * len(found)
    assert all(abs(row.score - exact[row.query_id, row.id]) < 1e-6 for row in found)


@pytest.mark.parametrize("width", [3, 64, 200])
def test_codes_within_a_radius_match_brute_force(width):
    codes = np.packbits(np.random.default_rng(width).random((700, width)) < 0.2, axis=1)
    codes[300:320] = codes[0]
    apart = np.unpackbits(codes[:50, None] ^ codes[None], axis=2).sum(2)
    indexes = nearest_codes.ByteIndexes(codes)
    for radius in (0, 1, width // 3, width):
        found = list(indexes.within(codes[:50], radius))
        assert [near.tolist() for near in found] == [np.flatnonzero(row <= radius).tolist() for row in apart]


def test_equal_neighbours_come_in_order_of_id(spark):
    """Long vectors, each held by ten rows, beside rows that repeat an id or lack one, a vector or a part."""
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(30, 20)) * 1e6, 10, axis=0).tolist()
    odd = [(0, vectors[0]), (None, vectors[0]), (300, None), (320, []), (340, [None] * 20), (360, [1.0] * 3)]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id bigint, v array<double>").repartition(3)
    found = nearest_codes.nearest(rows, "vec_id", "v", "id % 20 = 0", 5).orderBy("query_id", "rank").collect()
    assert [(row.query_id, row.rank, row.id) for row in found] == [(k, rank, k + rank) for k in range(0, 300, 20) for rank in range(1, 6)]


@pytest.mark.parametrize(("text", "fixed", "added"), [
    ("write to ann.b@mail.example.com or 10.0.0.255", ["email", "ip"], []),
    ("4111 1111 1111 1111 and +49 (30) 555-0123", ["card", "phone"], []),
    ("ip 10.0.0.256 in 1999", [], []),
    ('token = "5be19f7702ac5d8836e0f1a97b3c2d445a6e8f02" here', [], ["secret"]),
    ("licensed under 3.0. in 2012", [], []),
])
def test_personal_data_kinds(text, fixed, added):
    # Addresses, numbers and the token are made up for the test.
    (own, new), = personal_data.find([text], FIELD)
    assert [kind for *_, kind in own] == fixed and [kind for *_, kind in new] == added


FIELD = personal_data.Field()


# Made up for the test and unlike the lines that the field is trained on: {label|span}.
HELD_OUT = """
passwd: {secret|greentractorvalley} opens the shed
the token = {secret|hJwPqLxVbnRtYs} is dead
secret="{secret|copperkettlemoon}"
api_key = {secret|5fe1a0b9d27c4483ab16} was revoked
password = {secret|correcthorsebattery}
the password is checked twice
my secret is safe with you
Prof. {name|Ingrid Halvorsen} gave the talk
then Mr {name|Okafor} left the room
my name is {name|Delia Thornbury} and this is my dog
Frau {name|Liselotte Brandt} wohnt hier
name: {name|Ravi Menon}
Dear members, the Annual Meeting is in June
The Great Northern Railway opened its line to York
he lives at {address|77 Willow Road} with his cat
write to {address|1420 Stone Bridge Lane}, please
the shop at {address|5 Harbour Square} is shut
14 people crossed the street
my phone is {local_phone|555-0171} at home
call {local_phone|(030) 555-0128} before noon
tel {local_phone|312-555-0190} for help
my account {account|7710 4428 9035 1167} is empty
pay into {account|9023417765120934} by Friday
order 20250107123456 shipped
order no. 77120034518 was lost
ISBN 9781402894626 is a cook book
build 2025010712 of version 14.2.1 is out
invoice 99120044733 is due
between 1881 and 1884 it grew by 12,400
"""


def test_personal_data_in_unseen_lines():
    wanted, texts = set(), []
    for k, line in enumerate(HELD_OUT.strip().split("\n")):
        texts.append(re.sub(r"\{\w+\|([^}]*)\}", r"\1", line))
        wanted |= {(k, label, span) for label, span in re.findall(r"\{(\w+)\|([^}]*)\}", line)}
    found = {(k, label, texts[k][a:b]) for k, (_, new) in enumerate(personal_data.find(texts, FIELD)) for a, b, label in new}
    right = len(found & wanted)
    assert right >= 0.9 * len(found) and right >= 0.9 * len(wanted), (found - wanted, wanted - found)


def test_long_texts_are_read_to_their_end():
    words_before = "é plain words " * 60
    line = words_before + "password = correcthorsebattery " + words_before
    alone, long = personal_data.find([line, "\n".join([line] * 1500)], FIELD)
    at = line.index("correct")
    assert alone[1] == [(at, at + 19, "secret")]
    assert long[1] == [(k * (len(line) + 1) + at, k * (len(line) + 1) + at + 19, "secret") for k in range(1500)]
    assert personal_data.find(["", " ", "=", "= a", "x" * 3_000_000], FIELD) == [([], [])] * 5 and personal_data.find([], FIELD) == []


def test_spans_become_marks(spark):
    texts = [None, "", "mail a@b.example and c@d.example!", "\U0001f600 +49 30 5550 1234"]
    docs = frame(spark, texts).withColumn("s", personal_data.spans_column("text", FIELD))
    got = {row.doc_id: row.t for row in docs.select("doc_id", personal_data.masked_column(F.col("text"), F.concat("s.fixed", "s.added")).alias("t")).collect()}
    assert got == {0: None, 1: "", 2: "mail <email> and <email>!", 3: "\U0001f600 <phone>"}


