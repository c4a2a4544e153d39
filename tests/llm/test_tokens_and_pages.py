"""Piece encoding, token files and page texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece

from agroflux.llm.html_extraction import extract_main_text
from agroflux.llm.pieces import PieceTransducer, check_model, decode_pieces, encode_and_compare, encode_pieces
from agroflux.llm.token_counts import document_lengths

ODD_TEXTS = [
    "", " ", "a  b\nc", " x ", "\t é ＡＢ ﬁ é", "\r\n\r\n a", "</s> <unk>", "aaaaaaaaaaaaa bananananana", "x² . m². ²",
    "hello world, this is GREAT!!! 12345 日本語 😀", "-----=== (a.b.c) it's e.g. http://x.y/z?q=1&r=2", "\x00\x7f", "w" * 5000,
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_shortest_path_gives_the_models_own_pieces(spark, model_file, small_tables):
    texts = [r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("text").collect()]
    model, own = PieceTransducer(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in ODD_TEXTS + texts:
        ids = np.frombuffer(model.encode(text), dtype=np.int32).tolist()
        assert ids == own.encode(text)
        assert model.decode(ids) == text


def test_pieces_round_trip(spark, model_file):
    rows = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, None]], "text string")
    encoded = rows.select("text", encode_pieces(spark, model_file, rows.text).alias("ids"))
    for row in encoded.select("text", decode_pieces(spark, model_file, encoded.ids).alias("back")).collect():
        assert row.back == (row.text or "")


def test_pieces_compared_in_one_pass(spark, model_file):
    # The sign that marks blanks comes back as a blank.
    rows = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, None, "a▁b"]], "text string")
    both = encode_and_compare(spark, model_file, rows.text)
    for row in rows.select("text", both.alias("both"), encode_pieces(spark, model_file, rows.text).alias("ids")).collect():
        assert row.both.ids == row.ids and row.both.restored == (row.text != "a▁b")


def test_document_lengths(spark, tmp_path):
    # Made-up token files; 9 ends a document.
    files = {"a": [1, 2, 9, 9, 3, 9], "b": [9], "c": [], "d": [4] * 10, "e": [5] * 7 + [9, 6]}
    for name, ids in files.items():
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, dtype="<u2").tobytes())
    expected = {("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("b", 0, 0, 0), ("d", 0, 0, 10), ("e", 0, 0, 7), ("e", 1, 8, 1)}
    for block in (1, 3, 100):
        found = document_lengths(spark, str(tmp_path), 9, block_tokens=block).collect()
        assert {(os.path.basename(r.path)[0], r.document, r.start, r.n_tokens) for r in found} == expected


def test_main_text(spark):
    # Made-up pages of one host, one of them without the host's usual container.
    frame = (
        "<html><head><title>no</title><script>var a='</p>';</script></head><body class='with-sidebar'>"
        "<header>no</header><nav><ul><li>no</ul></nav><div class='cookie-notice'>no</div>{}"
        "<aside>no</aside><div id=comments><p>no</div><form>no</form><footer>no</footer>"
    )
    article = "<div class='post n{}'><h1>Title &amp;\n more</h1><!-- no --><p>One<br>two <b>bold</b><p>Three &lt;b&gt;<div class=ad>no</div></div>"
    rows = [(i, "http://h.example/a", frame.format(article.format(i))) for i in range(5)]
    rows += [(5, "http://h.example/b", frame.format("<main><p>other form</main>")), (6, None, "<p>bare"), (7, "x", None), (8, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    for i in range(5):
        assert found[i] == "Title & more\n\nOne two bold\n\nThree <b>"
    assert [found[i] for i in (5, 6, 7, 8)] == ["other form", "bare", "", ""]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_text_beside_the_body_is_kept(spark):
    # Made-up pages: a title and an end beside the long body, and a page of the host with little in that container.
    body = "<p>" + "long text " * 60 + "</p>"
    post = f"<body><div class=logo>Site</div><div class=post><h1>Title</h1><div class=body>{body}</div><div>The end.</div></div>"
    other = f"<body><div class=post>Short</div><div class=story><h1>Other</h1>{body}</div>"
    rows = [*((i, "http://h.example/a", post) for i in range(3)), (3, "http://h.example/b", other)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = ("long text " * 60).strip()
    assert [found[i] for i in range(4)] == [f"Title\n\n{text}\n\nThe end."] * 3 + [f"Other\n\n{text}"]


@pytest.mark.parametrize("kind", ["rewrites", "weighs"])
def test_models_of_other_kinds_are_refused(model_file, kind):
    class Changed(sentencepiece.SentencePieceProcessor):
        def normalize(self, text):
            found = super().normalize(text)
            return found.lower() if kind == "rewrites" else found

        def get_score(self, piece):
            return super().get_score(piece) - (0.5 if kind == "weighs" else 0)

    check_model(sentencepiece.SentencePieceProcessor(model_file=model_file))
    with pytest.raises(ValueError, match="not supported"):
        check_model(Changed(model_file=model_file))


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><nav>no</nav>{}<label>no</label><select><option>no</select></form>",
        "<div class='row right-sidebar'>{}<div class=sidebar>no</div></div>",
        "<div class=content-sidebar>{}</div>",
        "<div class=social-science>{}</div>",
        "<div class=related-work>{}</div>",
        "<article class=category-notices>{}</article>",
        "<article>{}</article><section id=comments>" + "<article><p>A reader writes no.</article>" * 30 + "</section>",
    ],
)
def test_layout_boxes_hold_the_article(spark, layout):
    text = "A sentence of the article. " * 12
    rows = [(1, "http://l.example/", "<body><header>no</header>" + layout.format(f"<p>{text}</p>"))]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).first()
    assert found.text == text.strip()
