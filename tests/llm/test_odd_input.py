"""Markup, letters, keys, ids and column names that are rare but must not break or change a result."""

import base64
import random
import sys
import time

import numpy as np

from ledgerlens.llm import html_text, languages, lines, mixing, secrets, top_k
from ledgerlens.llm.html_text import visible_text


def test_markup_that_is_no_markup():
    assert visible_text("<![foo[x]]>a<![CDATA[b]]>c") == "ac"
    parts = ["<", "</", ">", "<!", "[", "]]>", "--", "<!--", "<![CDATA[", "&#", "x", "&amp", "td", "table", "tr", "<li>", "<p>", "<title>",
             "<script>", "'", '"', "=", "<?", "style=display:none", " ", "\0", "<svg>", "<textarea>", "/", "\n", "<td rowspan=3>"]
    rnd = random.Random(1)
    for _ in range(20_000):
        visible_text("".join(rnd.choice(parts) for _ in range(rnd.randint(1, 25))))


def test_what_ends_a_head():
    for page in ("<html><head><title>t</title><div>text", "<head><title>t</title>text", "<head><meta charset=x></head>text",
                 "<head><style>a</style><body>text"):
        assert visible_text(page) == "text"


def test_visible_parts_of_hidden_elements():
    assert visible_text("<div style='visibility:hidden'>no <b style='Visibility: visible'>yes</b></div>") == "yes"
    assert visible_text("<div style='display:none'>no <b style='visibility:visible;display:block'>no</b></div>") == ""
    assert visible_text("<ul style='visibility:hidden'><li>a<li style='visibility:visible'>b</ul>") == "- b"


def test_options_and_spanning_cells():
    assert visible_text("<select><option>one<option>two</select>") == "one\ntwo"
    table = ("<table><tr><th>a<th>b<th>c<tr><td colspan=2>wide one<td>z<tr><td rowspan=2>r<td>1<td>2<tr><td>3<td>4"
             f"<tr><td>{'w' * 50}<td>x<td>y</table>")
    assert visible_text(table).split("\n") == ["a  b      c", "wide one  z", "r  1      2", "   3      4", "w" * 50, "   x      y"]


def test_time_grows_with_the_page():
    started = time.process_time()
    for page in ("<p><button>" + "<div>" * 20_000, "<b><table>" + "<i>" * 40_000 + "</b>" * 40_000):
        visible_text(page)
    assert time.process_time() - started < 20


def test_letters_are_those_of_unicode():
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    found = languages.Alphabet().letters(points) > 0
    assert [i for i in np.flatnonzero(found != [chr(i).isalpha() for i in points.tolist()])] == []


def test_texts_in_rare_scripts_have_a_language(spark):
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")], "doc_id long, text string, lang string")
    texts = ["ＴＨＥ", "ﺎﻠ", "ꀀꀁ", "ｶﾅ", "\U0001d400\U0001d401", "䷀䷁"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in languages.languages(docs, languages.train(labelled)).collect()}
    assert [found[i] == "und" for i in range(6)] == [False] * 5 + [True]  # the last are hexagrams


def der(*parts):
    body = b"".join(parts)
    size = len(body).to_bytes(2, "big")
    return b"\x30\x82" + size + body


def test_a_time_stamp_request_is_no_key():
    # Made up for the test: version, imprint of an algorithm and a hash, nonce, and a flag.
    imprint = b"\x30\x31\x30\x0d\x06\x09" + bytes(range(9)) + b"\x05\x00\x04\x20" + bytes(32)
    request = der(b"\x02\x01\x01", imprint, b"\x02\x08" + bytes(range(1, 9)), b"\x01\x01\xff")
    numbers = b"".join(b"\x02\x10" + bytes(range(i, i + 16)) for i in range(1, 9))
    for data, is_key in ((request, False), (der(b"\x02\x01\x00", numbers), True), (der(b"\x02\x01\x00", numbers[:36]), False),
                         (der(b"\x02\x01\x01", b"\x04\x20" + bytes(32), b"\xa0\x03\x02\x01\x07"), True)):
        assert secrets.is_private_key(data) == is_key
        assert bool(secrets.find_secrets(base64.b64encode(data).decode())) == is_key


def test_lines_that_claim_great_lengths_take_no_time():
    line = base64.b64encode(b"\x30\x83\x05\x00\x00\x02\x01\x00" + b"\x02\x00" * 20)[:64].decode()
    mark = base64.b64encode(secrets.SSH_MARK + bytes(12) + b"\xff\xff\xff\xff" + bytes(17)).decode()
    started = time.process_time()
    assert secrets.find_secrets("\n".join([line, mark] * 8_000)) == []
    assert time.process_time() - started < 10


def test_ids_stay_exact_beside_nulls(spark):
    large = 2**53 + 1
    docs = spark.createDataFrame([(large, "a b"), (None, "c"), (None, None)], "doc_id long, text string").selectExpr("*", "'s' AS source")
    assert sorted(row.doc_id or 0 for row in mixing.mixture(docs).collect()) == [0, 0, large]
    vectors = spark.createDataFrame([(large, [1.0]), (None, [3.0]), (2, [2.0])], "vec_id long, v array<double>")
    known = top_k.quantised(vectors, "vec_id", "v")
    assert sorted((row.query_id, row.vec_id) for row in top_k.top_k(known, known).collect()) == [(2, large), (large, 2)]


def test_any_column_names(spark):
    docs = spark.createDataFrame([(1, "same line\nown", "x"), (2, "same line\nother", "y")], "doc_id long, text string, source string")
    odd = docs.selectExpr("*", "7 AS _id", "8 AS _lines", "9 AS _copies", "10 AS __copies", "11 AS _copy")
    left = lines.deduplicated_lines(odd)
    assert left.columns == [*odd.columns, "n_removed"] and {row.text for row in left.collect()} == {"same line\nown", "other"}
    assert mixing.mixed_documents(odd, mixing.mixture(odd, weights=(1,))).columns == odd.columns
