"""Reading broken and unusual markup. All pages are made up for the tests."""

import time

import pytest

from tidemark.llm.html_blocks import text_blocks


def lines(page):
    article, other = text_blocks(page)
    return article + other


@pytest.mark.parametrize(("page", "expected"), [
    ('<p class="ad">Buy<p>Real text</p>', ["Real text"]),
    ('<ul><li class="ad">Buy<li>Real text</ul>', ["Real text"]),
    ('<ul><li class="ad">Buy<ul><li>now</ul>here<li>Real</ul>text', ["Real", "text"]),
    ("<table><tr><td class=ad>Buy<td>Real<tr><td>text</table>", ["Real", "text"]),
    ('<article><div class="ad">Buy</article><p>Real text', ["Real text"]),
    ("<head><title>Name</title><p>Real text", ["Real text"]),
])
def test_a_left_out_element_ends_where_a_browser_ends_it(page, expected):
    assert lines(page) == expected


@pytest.mark.parametrize(("label", "kept"), [
    ("share-price", True), ("social-history", True), ("loading", True), ("search-warrant", True),
    ("share-buttons", False), ("story adSlot", False), ("ad-300x250", False), ("comments_list", False),
])
def test_only_whole_labels_mark_surroundings(label, kept):
    assert lines(f'<p class="{label}">Text</p>') == (["Text"] if kept else [])
    assert lines(f'<p data-class="ad" title="class=ad" id="{label}">Text</p>') == (["Text"] if kept else [])


def test_stray_quotes_put_no_markup_into_the_text():
    assert lines('<p class="a"">One</p><p title=5">Two</p><p>Three</p>') == ["One", "Two", "Three"]
    assert lines('<a href="x>One</a><p class="b">Two</p>') == ["One", "Two"]
    assert lines('<p title="a > b">One</p>') == ["One"]


def test_left_out_parts_within_a_block_do_not_split_it():
    assert lines("One <span class='share'>Share</span> two<br>three") == ["One two three"]


@pytest.mark.parametrize("part", ["<a x", "<a x='\" ", "<a = ", "</script", "<!-", "<b><td></td>", "<div>", "<li><b>"])
def test_time_grows_with_the_length_of_a_broken_page(part):
    def seconds(size):
        began = time.process_time()
        text_blocks(part * (size // len(part)) + '"')
        return time.process_time() - began

    assert seconds(800_000) < 20 * max(seconds(100_000), 0.01)
