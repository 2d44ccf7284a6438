"""Tests for HTML text extraction. All pages are synthetic, and many are intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marksheet.llm.html_text import extract_text, render
from tests.builders import frame
from tests.compare import get_physical_plan
from tests.llm.corpus import with_clashing_columns

SPACING_CASES = {
    "a \n\t b<b> c</b><i>d </i> e": "a b cd e",
    "<h1>Title</h1><p>One</p><p>Two</p><div>a</div><div>b</div>": "Title\n\nOne\n\nTwo\n\na\nb",
    "<br>a<br> b<br><br>c<br>": "a\nb\n\nc",
    "x<pre>\n  a  b\n\n c</pre>y": "x\n\n  a  b\n\n c\n\ny",
    "<p>a</p><blockquote>b<br>c</blockquote>": "a\n\n    b\n    c",
    "&lt;p&gt; &amp;amp; &#233;&#xe9; &copy a&nbsp; b &nosuch;": "<p> &amp; éé © a\xa0 b &nosuch;",
    "a<span style='display:block'>b</span><div style='display: inline'>c</div>d": "a\nb\ncd",
}
IMPLIED_TAG_CASES = {
    "<title>t</title><p>one<p><b>two<br><p>three<div>four": "one\n\ntwo\n\nthree\n\nfour",
    "a</p>b</br>c</div>d": "a\n\nb\ncd",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n    meaning\nnext",
    "<p hidden>gone<p>shown": "shown",
    "<h1 hidden>gone</h2>shown": "shown",
    "<b hidden>gone<p>gone</b></p>shown": "shown",
    "<table>before<tr><td>a<td>b</table>after": "before\n\na  b\n\nafter",
    "<select><option>a<option>b</select>c": "a\nb\nc",
    "<td>a</td></body></html> b": "a b",
}
VISIBILITY_CASES = {
    '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><noscript>no</noscript>yes': "yes",
    '<div hidden>no</div><p style="color:red; DISPLAY: none !important">no</p><template><p>no</template>yes': "yes",
    '<div style="visibility:hidden">no <b style="visibility:visible">yes</b></div>': "yes",
    "<style>.ad, p#x {display:none}</style><p id=x>no<p class='b ad'>no<p class=a>yes": "yes",
    "<style>@media print {.a {display:none}} /* p {display:none} */</style><p class=a>yes": "yes",
    "<details><summary>yes</summary>no<p>no</details><dialog>no</dialog>": "yes",
    '<input type=hidden value=no><input value="yes"><img alt=no><svg><title>no</title><defs/></svg>': "yes",
    '<a title="a > b" href=x>yes</a><a href="cut off': "yes",
    "1 < 2 <3 <!-- never closed": "1 < 2 <3",
}
CSS_CASCADE_CASES = {
    "<style>.flex {display:flex} .off {display:none}</style><p class='off flex'>no</p>yes": "yes",
    "<style>.off {display:none!important} #a {display:block}</style><p id=a class=off style=display:block>no": "",
    "<style>#a {display:none}</style><p id=a style=display:block>yes": "yes",
    "<style>.tab.on {display:block} .tab {display:none}</style><p class=tab>no<p class='on tab'>yes": "yes",
    "<style>.menu UL {display:none}</style><div class=menu><div><ul>no</ul></div></div><ul>yes</ul>": "yes",
    "<style>nav>b i {display:none}</style><nav><b><b><i>no</i></b></b><u><b><i>yes</i></b></u></nav>": "yes",
    "<style>[data-ad], p[lang='xx'] {display:none}</style><p data-ad>no<p lang=xx>no<p lang=en>yes": "yes",
    "<style>html > body.home .back {display:none}</style><body class=home><a class=back>no</a>yes": "yes",
    "<style>p:hover, b + p, [id^=a], p >, {display:none}</style><b></b><p id=a>yes": "yes",
    "<style>div {display:table-cell}</style><div>a</div><div>b</div>": "a b",
    "<style>td.n {text-align:right}</style><table><td>total<tr><td class=n>7</table>": "total\n    7",
}
LIST_CASES = {
    "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>f": "- a\n  - b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li>a<li hidden>no<li>b<br>c<li value=3>d<li>e</ol>": "9. a\n10. b\n    c\n3. d\n4. e",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
}
TABLE_CASES = {
    "<table><caption>Stock</caption><tr><th>Item<th>Count<tr><td>Pineapple<td align=right>7<tr><td>日本<td>1</table>": (
        "Stock\nItem       Count\nPineapple      7\n日本       1"
    ),
    "<table><tr><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<br>d</table>": "a  wide cell\n   b  c\n      d",
    "<table><tfoot><td>f<tbody><td>b<tr hidden><td>no<thead><td>h</table>": "h\nb\nf",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>": "a  b   c\n   dd  e",
    f"<table><td>{'x' * 90}<td>a<tr><td>y<td>b</table>": f"{'x' * 90}  a\ny{' ' * 81}b",
}
CASES = (
    SPACING_CASES
    | IMPLIED_TAG_CASES
    | VISIBILITY_CASES
    | CSS_CASCADE_CASES
    | LIST_CASES
    | TABLE_CASES
)

TAGS = "a b blockquote br caption dd div h1 li ol p pre select table tbody td tr ul".split()
MARKUP_STRATEGY = st.sampled_from(
    [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
    + ["<td colspan=2 rowspan=0>"]
)


@pytest.mark.parametrize("html", CASES)
def test_renders_expected_text(html):
    assert render(html)[1] == CASES[html]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(MARKUP_STRATEGY, max_size=4), max_size=20))
def test_malformed_html_renders_each_visible_word_once(markup):
    text = render(
        "".join(f"{''.join(tags)} w{index} " for index, tags in enumerate(markup))
    )[1]
    assert sorted(word for word in text.split() if word.startswith("w")) == sorted(
        f"w{n}" for n in range(len(markup))
    )


@pytest.mark.parametrize(
    "part",
    [
        "<blockquote>",
        "<ul><li>",
        "<li><dd>",
        "<table><td>",
        "<b>",
        "<a b='",
        "<!--",
        "<",
        "&#1",
        "9",
        "<p></i>",
    ],
)
def test_pathological_html_renders_within_time_limit(part):
    start = time.process_time()
    assert render(f"kept &#{part * 20_000}")[1].startswith("kept")
    assert time.process_time() - start < 5


@pytest.mark.parametrize(
    "part", ["i ", " ", "[a=", "i>", "b,", "b{display:inline}", "/*", "{"]
)
def test_pathological_css_renders_within_time_limit(part):
    start = time.process_time()
    assert (
        render(f"<style>{part * 20_000} b {{display:none}}</style>kept{'<b>' * 5_000}")[
            1
        ]
        == "kept"
    )
    assert time.process_time() - start < 5


def test_extract_text_renders_each_row_once_and_preserves_columns(spark):
    long_page = "<p>word" * 100_000
    rows = [
        (1, "<title> A\n&amp; B </title>x"),
        (1, "<title> A\n&amp; B </title>x"),
        (None, None),
        (2, ""),
        (3, long_page),
    ]
    pages_df = with_clashing_columns(
        frame(spark, "page_id long, html string", *rows), "text", "page"
    )
    result_df = extract_text(pages_df)
    assert result_df.columns == [*pages_df.columns, "title"]
    assert [
        (row.page_id, row.title, row.text, row.page) for row in result_df.collect()
    ] == [
        (1, "A & B", "x", "mine"),
        (1, "A & B", "x", "mine"),
        (None, None, "", "mine"),
        (2, None, "", "mine"),
        (3, None, "\n\n".join(["word"] * 100_000), "mine"),
    ]
    plan = get_physical_plan(result_df.where("text != ''"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert extract_text(pages_df.limit(0)).collect() == []
