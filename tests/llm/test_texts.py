"""Text, page and archive operators on small rows that the tests make up."""

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from riverbed.llm import bpe, html_text, language, mixing, pii, toxicity, warc
from riverbed.llm.ngram_join import shingles
from riverbed.llm.storage import new_folder, ship_package


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    ship_package(spark)


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_halves_join_to_the_tokens_of_the_whole_text():
    chance = random.Random(2)
    encoding = bpe.encoder(bpe.read_ranks(ranks()))
    parts = ["a", "the", " ", "   ", "\n", "'s", "'", "!", "12", "é", "日本", "🙂", "<|endoftext|>", "ing", "A"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(400))) for _ in range(300)]
    texts += ["x" * 5000, " " * 3000 + "y", "ab" * 2000, "7" * 999]
    for text in texts:
        whole = encoding.encode(text, allowed_special="all")
        assert bpe.encode_text(encoding, text, leaf_chars=50).tolist() == whole


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "Hello  world's\n\n end", "<|endoftext|>x", "naïve 日本", "z" * 40_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in df.select("text", bpe.encode_and_decode(spark, F.col("text"), ranks()).alias("t")).collect():
        assert row.t.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.t.decoded == (row.text or "")


def test_mixture_meets_targets_and_repeats_itself(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, "w " * (i % 50)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("rate", F.lit("old"))
    got = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    totals = got.groupBy("source").agg(F.sum(F.col("copies") * F.col("mix_size")).alias("taken"), F.first("target").alias("target"),
                                       F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 200 and r.most <= 2 and r.target <= 2 * r["size"] for r in totals)
    assert abs(sum(r.target for r in totals) - 1.5 * sum(r["size"] for r in totals)) < 1e-6
    again = mixing.mix_sources(docs.repartition(7), mixing.word_count(F.col("text")))
    assert sorted(got.select("doc_id", "copies").collect()) == sorted(again.select("doc_id", "copies").collect())
    assert mixing.mix_sources(docs.limit(0), mixing.word_count(F.col("text"))).count() == 0


def test_languages_are_told_apart(spark):
    words = {"aa": "lorem dolor amet", "bb": "schnick schnack weiß"}
    rows = [(i, " ".join(random.Random(i).choices(words[k].split(), k=9)), k) for i in range(40) for k in words]
    docs = spark.createDataFrame(rows + [(99, None, "aa"), (98, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    got = docs.select("lang", "text", language.predict(spark, model, F.col("text")).alias("p")).collect()
    assert all(r.p.lang_pred == (r.lang if r.text and r.text[0].isalpha() else "und") for r in got)
    assert language.train(docs.limit(0)).predict(["text"]) == (["und"], [0.0])


def test_toxic_terms_are_learnt_with_evidence(spark):
    rows = [(i, " ".join("".join(random.Random(i * 9 + j).choices("aeioulmn", k=12)) for j in range(9)) + (" villain" if i % 4 == 0 else ""))
            for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = docs.select("doc_id", toxicity.toxicity(spark, model, F.col("text")).alias("t")).collect()
    assert all((r.t.score >= 0.5) == (r.doc_id < 200 and r.doc_id % 4 == 0) for r in got)
    assert all(bool(r.t.evidence) == (r.t.score >= 0.5) for r in got)
    assert toxicity.train(docs, labels.limit(0)).score("villain", 5) == (0.0, [])


def test_toxic_words_of_few_examples_are_learnt(spark):
    rows = [(i, f"plain words {'scoundrel' if i < 20 else ''}") for i in range(200)]
    docs = spark.createDataFrame([(i, f"{text} {chr(97 + i % 26) * 3}{chr(97 + i // 26) * 9}") for i, text in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(200)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels).score("a scoundrel", 15)[0] > 0.9


def test_copies_do_not_make_neutral_words_telling(spark):
    # Half of the different texts of each label hold "harbour"; most of the other label's texts are copies of one.
    def text(i):
        words = ["".join(random.Random(i * 9 + j).choices("aeioulmn", k=12)) for j in range(9)]
        return " ".join(["uncharacteristically", *words, "harbour" * (i % 2), "villain" * (i < 300)])
    docs = spark.createDataFrame([(i, text(min(i, 360))) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)], "doc_id long, toxic int")
    terms = toxicity.train(docs, labels).terms
    assert "villain" in terms and "harbour" not in terms


def test_copies_are_told_by_sketches():
    texts = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=400)) for i in range(50)]
    texts += [text + " end" for text in texts[:20]] + ["", "one", "one"]
    sketches = [shingles(text, 5)[:toxicity.SKETCH] for text in texts]
    assert toxicity.first_copies(sketches) == [*range(50), 70, 71]


def test_surrogates_are_consistent_and_distinct(spark):
    # All persons, addresses and numbers are invented.
    rows = [(i, f"Mail p{i}@mail.example, then P{i}@MAIL.example.") for i in range(300)]
    rows += [(900, "Mrs. Ada Stone"), (901, None), (902, ""), (903, "1234 plain 4111111111111112"), (900, "Mrs. Ada Stone")]
    got = pii.replace_pii(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    mails = {r.doc_id: r.text.rstrip(".").replace("Mail ", "").split(", then ") for r in got if r.doc_id < 300}
    assert len(got) == len(rows) and all(a == b and "mail" not in a for a, b in mails.values())
    assert len({a for a, _ in mails.values()}) == 300
    rest = {r.doc_id: (r.text, r.n_replaced) for r in got if r.doc_id > 900}
    assert rest == {901: (None, 0), 902: ("", 0), 903: ("1234 plain 4111111111111112", 0)}
    assert len({r.text for r in got if r.doc_id == 900}) == 1


def test_short_addresses_and_masked_passwords_all_get_surrogates(spark):
    # All addresses and passwords are made up for the test.
    rows = [(i, f"Write to a@m{i}.example") for i in range(60)] + [(60, "password: ********"), (61, "password: --------")]
    got = pii.replace_pii(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len({r.text for r in got}) == 62 and all(r.n_replaced == 1 and r.text != rows[r.doc_id][1] for r in got)


def test_names_and_numbers_grow_when_all_of_their_length_are_taken(spark):
    # All names and numbers are made up for the test.
    kinds = [("man", "ada"), ("phone", "12125551234"), ("card", "4111111111111111"), ("ip", "10.0.0.1"), ("social", "123456789")]
    rows = spark.createDataFrame([(*k, a) for k in kinds for a in (0, 12)], "kind string, entity string, attempt int")
    got = rows.withColumn("s", pii.surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), "key")).collect()
    sizes = {(r.kind, r.attempt): len(r.s) for r in got}
    assert all(sizes[kind, 12] > sizes[kind, 0] for kind, _ in kinds)


def test_phone_numbers_in_common_formats_are_replaced_whole(spark):
    # All numbers are made up for the test.
    phones = ["212 555 1234", "212-555-1234", "(212) 555-1234", "+1 (212) 555-1234", "+33 1 23 45 67 89", "+49 (0)30 1234567",
              "+49 30 123 456 78", "+442079460958", "+9 (999) 999-9999"]
    rows = list(enumerate(f"Call {phone}, please" for phone in phones)) + [(99, "100 200 300 and 1 234 567 890")]
    got = {r.doc_id: r for r in pii.replace_pii(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, phone in enumerate(phones):
        new = got[i].text.removeprefix("Call ").removesuffix(", please")
        assert got[i].n_replaced == 1 and new != phone and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", phone)
        assert sum(a != b for a, b in zip(phone[-7:], new[-7:])) > 2
    assert got[99].text == rows[-1][1]


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = "<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One<br>two <b>x</b><p>Three</article><footer>F</footer>"
    rows = [(0, "http://a.example/1", marked), (1, None, None), (2, "http://a.example/2", "")]
    rows += [(i, f"http://b.example/{i}", f"<div class=box><p>Same line</p></div><p>Own text {i}</p>") for i in range(3, 12)]
    got = {r.page_id: r.main_text for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "A & B\n\nOne two x\n\nThree", 1: "", 2: "", **{i: f"Own text {i}" for i in range(3, 12)}}


@pytest.mark.parametrize("opening", ["<div class='content has-sidebar'>", "<article class='post category-social'>",
                                     "<div class='layout-no-sidebar'>", "<main id=page class='no-comments'>"])
def test_names_that_describe_an_element_keep_its_text(opening):
    page = f"{opening}<p>The article</p><div class='site-footer'>F</div><ul class=comments-list><li>C</ul>"
    assert [block.text for block in html_text.read_blocks(page)] == ["The article"]


@pytest.mark.parametrize("part", ["<a href='x\">", '<a ">" ', "<a ", "<!x", "<p title=\"it's>"])
def test_long_pages_with_stray_quotes_are_read_in_time(part):
    start = time.process_time()
    html_text.read_blocks("<p>One</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10
    assert html_text.read_blocks("<p>One</p>" + part)[0].text == "One"


def test_versions_of_a_page_keep_their_article(spark):
    def page(i, text):
        return f"<body data-token={i}><nav>Advert {i}</nav><div class=story><p>{text}</p></div></body>"
    rows = [(i, "http://c.example/1", page(i, "The same article")) for i in range(8)] + [(8, "http://c.example/2", page(8, "Another one"))]
    got = {r.page_id: r.main_text for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: "The same article" for i in range(8)}, 8: "Another one"}


def test_archives_give_back_their_captures(spark):
    pages = ["<p>é</p>", None, "", "WARC/1.1\r\n\r\nContent-Length: 9\r\n", "<p>é</p>"]
    df = spark.createDataFrame([(i, f"http://x.example/{i}\n", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    folder = new_folder(spark)
    warc.write_archives(df, folder, "2026-01-01T00:00:00Z")
    got = {int(r.metadata.block.split()[1]): r.response for r in warc.assemble(warc.read_records(spark, folder)).collect()}
    assert {i: r.record_type for i, r in got.items()} == {0: "response", 1: "response", 2: "revisit", 3: "response", 4: "revisit"}
    assert all(bytes(r.payload) == (pages[i] or "").encode() for i, r in got.items() if r.record_type == "response")
    assert got[4].refers_to == got[0].record_id and got[4].payload_digest == got[0].payload_digest
