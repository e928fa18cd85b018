"""What is taken from made-up pages: names, ratios and broken markup."""

import time

import numpy as np
import pytest

from shelfwise.llm import html_text
from shelfwise.llm.html_text import main_text

PROSE = "<p>One long sentence, with commas, tells the story of the day; another one follows. And then there is more.</p>"
TOLD = main_text(PROSE)


@pytest.mark.parametrize("name", ["share-capital", "price-notice-period", "comment-on-law", "adverb"])
def test_names_that_say_something_else_lose_no_text(name):
    page = f"<article><h1>Title</h1>{PROSE * 3}<p class='{name}'>Short.</p><div id={name}><p>Two words</p></div></article>"
    assert main_text(page).split("\n") == ["Title", TOLD, TOLD, TOLD, "Short.", "Two words"]


@pytest.mark.parametrize("name", ["comments", "comment-list", "user-comments", "cookie-notice", "ad", "share-buttons left"])
def test_names_beside_the_article_lower_the_score(name):
    beside = f'<div class="{name}"><p>I liked this one, thanks. Very good!</p></div>'
    assert main_text(f"<body><article>{PROSE * 4}{beside}</article>{beside}</body>") == "\n".join([TOLD] * 4)
    # Where such a name is all there is, it is the article.
    assert main_text(f'<body><div class="{name}">{PROSE}</div></body>') == TOLD


def test_ratios_choose_the_container(monkeypatch):
    links = "<div>" + "".join(f"<p>Page {i}</p>" for i in range(40)) + "</div>"
    page = f"<body>{links}<div><h1>Title</h1><div>{PROSE * 3}<p>Short.</p></div></div>{links}</body>"
    assert main_text(page).split("\n") == ["Title", TOLD, TOLD, TOLD, "Short."]
    monkeypatch.setattr(html_text, "path_scores", lambda blocks: np.ones(len(blocks)))
    assert len(main_text(page).split("\n")) > 40


@pytest.mark.parametrize("broken", ["<a ", "<div>", "<b>x", "<p x='", '<a ">', "</p>x", "<!--", "<x y=\"'>", "<li>a", "<span></i>"])
def test_time_grows_with_the_length_of_broken_pages(broken):
    def seconds(n):
        begin = time.process_time()
        assert main_text(PROSE + broken * n).startswith(TOLD)
        return time.process_time() - begin

    # Eight times the page would take 64 times as long if every tag looked through the rest of it.
    assert seconds(80_000) < 25 * max(seconds(10_000), 0.02)
