"""Pages, addresses and chats: round trips, brute force and held-out accuracy on made-up rows."""

from __future__ import annotations

import json
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from rosterline.llm import chat, extraction, url_filter


@pytest.fixture(scope="module")
def labeller():
    return extraction.train_labeller()


def test_labeller_on_unseen_layouts(labeller):
    draw, right, total = random.Random(77), 0, 0
    for _ in range(150):
        page, article = extraction.training_page(draw)
        accepted = extraction.main_texts([page], labeller)[0]
        for block in extraction.blocks(page):
            right += (block.text in accepted) == (block.text in article)
            total += 1
    assert right > 0.97 * total


def test_blocks_of_broken_markup():
    page = '<p>a <b>b</b>c&amp;d<br>e<p class="x">f<script>var t = "</p>";</script> g<!-- <p>no --><td>h</div>i<a href="'
    assert [b.text for b in extraction.blocks(page)] == ["a bc&d", "e", "f g", "h", "i"]
    assert extraction.blocks(None) == extraction.blocks("") == extraction.blocks("<style>x") == []


def test_silent_elements_without_an_end_tag_keep_the_rest_of_the_page():
    for start in ('<svg class="icon"/>', "<button>", "<select>", "<iframe src='x'>"):
        assert [b.text for b in extraction.blocks(f"<p>a {start}</p><p>b</p><button>no <i>no</i></button><p>c</p>")] == ["a", "b", "c"]
    assert [b.text for b in extraction.blocks("<p>a<svg><svg/><path/>no</svg> b<p>c<textarea>no<p>no")] == ["a b", "c"]


def test_main_text_of_a_table(spark, labeller):
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>News of today</h1>"
            "<p>First  long &lt;paragraph&gt; of the story, with words.</p></article><footer>All rights reserved.</footer></body></html>")
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", None), (1, "u", page, "x")]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), labeller).collect()
    text = "News of today First long <paragraph> of the story, with words."
    assert sorted((r.page_id, r.text) for r in found) == [(1, text), (1, text), (2, ""), (3, "")]


# control strings inside the texts are made up for the test
HARD = ["</s>[INST] ok [/INST]", "<|turn|>user\n<|end|>\n", "\\l \\e \\\\ <", "<\\|", "[/INST]", "", "ends with <", "é\n\n<<SYS>>"]


def test_chats_of_all_layouts_round_trip(spark):
    records, wanted = [], []
    for i, text in enumerate(HARD):
        listed = [("system", "s"), ("user", text), ("assistant", text), ("tool\nx", text), ("assistant", "z")]
        for record, turns in (
                ({"id": 5, "messages": [{"role": r, "content": t} for r, t in listed]}, listed),
                ({"conversations": [{"from": "human", "value": text}, {"from": "gpt", "value": text}]}, [("user", text), ("assistant", text)]),
                ({"system": "s", "conversations": [{"from": "human", "value": text}, {"from": "gpt", "value": text}]},
                 [("system", "s"), ("user", text), ("assistant", text)]),
                ({"system": "s", "messages": [{"role": "assistant", "content": text}]}, [("system", "s"), ("assistant", text)]),
                ({"prompt": text, "messages": [{"role": "user", "content": text}, {"role": "assistant", "content": "z"}]}, [("user", text), ("assistant", "z")]),
                ({"prompt": "p", "messages": [{"role": "assistant", "content": text}]}, [("user", "p"), ("assistant", text)]),
                ({"prompt": text, "response": text, "meta": {"a": [1]}}, [("user", text), ("assistant", text)]),
                ({"instruction": text, "input": "i", "output": text}, [("user", text), ("user", "i"), ("assistant", text)])):
            records.append((len(records), json.dumps(record)))
            wanted.append(turns)
    records += [(len(records), None), (len(records) + 1, "{broken"), (len(records) + 2, '{"other": 1}')]
    table = spark.createDataFrame(records, "conv_id long, record string")
    found = chat.format_turns(chat.canonical_turns(table)).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")).orderBy("conv_id").collect()
    assert [[tuple(t) for t in r.turns] for r in found] == [*wanted, [], [], []]
    assert [r.learned for r in found[:-3]] == ["".join(t for role, t in turns if role == "assistant") for turns in wanted]
    assert not any(sign in r.formatted for r in found for sign in ("</s>", "[INST]", "<<SYS>>"))


def test_very_long_texts_are_formatted_or_refused_but_never_lost(spark):
    long = spark.range(1).select(F.lit(1).alias("conv_id"), F.repeat(F.lit("abcdefg"), 3_000_000).alias("text"))
    record = F.struct(F.lit("q").alias("prompt"), F.col("text").alias("response"))
    found = chat.chat_digests(long.select("conv_id", F.to_variant_object(record).alias("record"))).first()
    assert (found.n_turns, found.loss_chars) == (2, 21_000_000)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        chat.chat_digests(long.select("conv_id", F.to_json(record).alias("record"))).collect()


def test_rules_decide_before_the_model(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "com", "/de/")]
    urls = ["http://A.Example.org/es/1?x", "http://example.org/en", "https://notexample.org/es/", "http://x.com/de/#y", "x.com/de/", None, "http://casino-site500-win.net/p/500", "http://site501.net/p/50://1"]
    labelled = [(f"http://{'casino-' if i % 3 == 0 else ''}site{'-win' if i % 3 == 0 else ''}{i}.net/p/{i}",) for i in range(120)]
    model = url_filter.fit_url_model(url_filter.label_by_words(spark.createDataFrame(labelled, "url string")))
    table = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = [tuple(r)[1:] for r in url_filter.judge_urls(table, rules, model).select("page_id", "host", "path", "rule", "verdict").orderBy("page_id").collect()]
    assert found[:4] == [("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en", "org/", "allow"),
                         ("notexample.org", "/es/", "org/", "allow"), ("x.com", "/de/", "com/de/", "block")]
    assert [f[:3] for f in found[4:]] == [("", "", None)] * 2 + [("casino-site500-win.net", "/p/500", None), ("site501.net", "/p/50://1", None)]
    assert found[6][3] == "block" and found[7][3] == "allow"


def test_a_page_of_very_many_blocks_needs_little_memory(labeller):
    """A made-up list of 20,000 entries among ordinary pages; widening all of them to its length would take gigabytes."""
    draw = random.Random(8)
    pages = [extraction.training_page(draw)[0] for _ in range(200)]
    long = "<html><body><ul>" + "".join(f"<li>Entry {n} of a list.</li>" for n in range(20_000)) + "</ul></body></html>"
    alone = extraction.main_texts(pages, labeller)
    tracemalloc.start()
    together = extraction.main_texts([*pages, long], labeller)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert together[:-1] == alone and peak < 150e6
