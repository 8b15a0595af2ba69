"""Parts of the text operators against brute force, on small inputs made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa

from landingzone.llm import decontaminate, fingerprint, fm_index, html_text, jaccard, packing, quality, tokens, warc, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = ["", None, "a b", "A  b!", "é É", "x" * 3000, "\n\n", "one two three four five six", "日本 語"]


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_words_match_a_pattern():
    found = words.words_of(pa.array(ODD))
    assert np.diff(found.first).tolist() == [len(_words(t)) for t in ODD]
    known = {}
    for word, value in zip([w for t in ODD for w in _words(t)], found.hashes.tolist(), strict=True):
        assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_index_finds_every_pattern():
    draw = np.random.default_rng(1)
    text = draw.integers(1, 5, 300)
    index = fm_index.FMIndex(text)
    patterns = np.array([[0, *draw.integers(1, 6, 2)] for _ in range(40)])
    for pattern, low, high in zip(patterns, *index.search(patterns), strict=True):
        places = sorted(index.locate(np.arange(low, high)).tolist())
        assert places == [i for i in range(299) if (text[i : i + 2] == pattern[1:]).all()]


def test_windows_of_short_and_long_items():
    items = ["a b c", "", None, " ".join(f"w{i}" for i in range(12))]
    texts = ["x a b c a b c", " ".join(f"w{i}" for i in range(1, 30)), None, "a b"]
    found = decontaminate.occurrences(words.words_of(pa.array(texts)), decontaminate.windows_of([1, 2, 3, 4], items))
    assert sorted(zip(*(x.tolist() for x in found), strict=True)) == [(1, 1, 4), (1, 4, 7), (4, 7, 17), (4, 8, 18)]


def test_fingerprints_follow_edits():
    draw = random.Random(4)
    text = "".join(draw.choice("abcdefgh ") for _ in range(4000))
    other = "".join(draw.choice("abcdefgh ") for _ in range(4000))
    texts = [text, text, text[:2000] + text[2001:], text[:2600] + other[:1400], other, "", "a"]
    prints = fingerprint.fingerprints([fingerprint.points(t) for t in texts])
    near = fingerprint.likeness(np.repeat(prints[:1], len(texts), 0), prints)
    assert near[1] == 1 and near[2] > 0.6 and 0.5 < near[3] < 0.8 and near[4] < 0.1 and near[5] == 0


def test_grades_follow_how_often_words_begin_alike():
    draw = random.Random(3)

    def text(often: float) -> str:
        return " ".join(
            ("zo" if draw.random() < often else draw.choice(("ka", "mi", "tu", "re"))) + "".join(draw.choices("abcdefghij", k=9))
            for _ in range(200)
        )

    grade = np.arange(600) % 2
    texts = [text(0.03 if g else 0.12) for g in grade]
    grader = quality.fit(*quality.features(*words.text_bytes(pa.array(texts[:400]))), grade[:400])
    owner, feature = quality.features(*words.text_bytes(pa.array(texts[400:])))
    score = np.bincount(owner, grader.weights[feature], 200) - grader.thresholds[-1]
    assert ((score > 0) == grade[400:]).mean() > 0.9


def test_cutoff_parts_the_highest_grade_from_each_other():
    grade = np.repeat([0, 1, 2], 30)
    chance = np.concatenate((np.linspace(0, 0.2, 30), np.linspace(0.4, 0.7, 30), np.linspace(0.75, 1, 30)))
    assert quality.best_cutoff(chance, grade, 2) == 0.75
    assert quality.best_cutoff(chance[20:], grade[20:], 2) is None


def test_cut_costs_as_little_as_any():
    draw = random.Random(2)
    for _ in range(200):
        n = draw.randint(1, 8)
        beliefs = [draw.uniform(-2, 2) for _ in range(n)]
        ties = [(i, j, draw.random()) for i in range(n) for j in range(i + 1, n) if draw.random() < 0.4]

        def cost(side, beliefs=beliefs, ties=ties):
            wrong = sum(abs(b) for b, s in zip(beliefs, side, strict=True) if (b > 0) != s)
            return wrong + sum(tie for i, j, tie in ties if side[i] != side[j])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert abs(cost(html_text.content_side(beliefs, ties)) - best) < 1e-6


def test_main_text_leaves_boilerplate():
    page = (
        "<nav><a href=/>Home</a></nav><div class=cookie-notice>We use cookies on this page.</div><article><h1>Title</h1>"
        "<p>First &amp; best\n  paragraph.<p>No</p><div class=ad>Buy this now.</div></article>"
        "<section id=comments><p>I read all of it and liked it.</p></section><script>var a = '</p>'</script><footer>c"
    )
    assert html_text.main_text(page) == "Title\nFirst & best paragraph.\nNo"
    assert html_text.main_text(None) == html_text.main_text("<script>x</script>") == ""


def test_an_element_around_the_whole_page_is_no_boilerplate():
    text = "A long sentence of the article tells its readers what happened in the town on that day, and why it did."
    for start, end in (("<form>", "</form>"), ("<div class=content-sidebar-wrap>", "</div>"), ("<div class=comments-open>", "</div>")):
        for tag in ("article", "div"):
            page = f"{start}<nav><a href=/>Home</a></nav><{tag}><p>{text}</p><p>{text}</p></{tag}>{end}"
            assert html_text.main_text(page) == f"{text}\n{text}"


def test_open_heads_and_closed_pictures_silence_nothing():
    text = "A long sentence of the article tells its readers what happened in the town on that day, and why it did."
    for start in ("<html><head><title>T</title><body>", "<head><meta charset=utf-8><div>", "<head><title>T</title>", "<div><svg/>", "<div><iframe src=a />"):
        assert html_text.main_text(f"{start}{text}") == text


def test_only_an_open_comment_hides_the_rest():
    text = "A long sentence of the article tells its readers what happened in the town on that day, and why it did."
    for start in ("<script><!-- var a = 1;</script>", "<script>a.indexOf('<!--')</script>", "<div title='<!--'>"):
        assert html_text.main_text(f"{start}<p>{text}</p>") == text
    assert html_text.main_text(f"<p>{text}</p><!-- <p>{text}</p>") == text


def test_best_fill_and_whole_tokens():
    assert packing.best_fill({7: 1, 5: 2, 3: 4}, 16) == {5: 2, 3: 2}
    lengths = [random.Random(i).randint(1, 100) for i in range(500)]
    groups = list(packing.fill(lengths, 100))
    assert sorted(i for g in groups for i in g) == list(range(500))
    assert max(sum(lengths[i] for i in g) for g in groups) <= 100
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = tokens.encoder(tokens.read_vocabulary(), special=True)
    for text in ODD:
        assert encode(text or "") == whole.encode(text or "", add_special_tokens=False).ids


def test_record_round_trip_and_joined_reads():
    digest = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
    row = warc.parse_record(warc.record_bytes(7, "http://a/b c\r\n", b"x\r\n\r\ny", digest, None, "2024-01-01T00:00:00Z"))
    assert (row["page_id"], row["payload"], row["payload_bytes"], row["record_type"]) == (7, "x\r\n\r\ny", 6, "response")
    row = warc.parse_record(warc.record_bytes(None, None, b"abc", digest, 9, "2024-01-01T00:00:00Z"))
    assert (row["page_id"], row["payload_bytes"], row["payload_digest"], row["refers_to"]) == (None, 3, digest, 9)
    entries = [("a", 0, 10), ("a", 10, 5), ("a", 10**6, 5), ("b", 0, 1)]
    assert [(r[0], r[1], r[2]) for r in warc.ranges(entries)] == [("a", 0, 15), ("a", 10**6, 10**6 + 5), ("b", 0, 1)]


def test_local_components():
    roots = jaccard.local_components(6, np.array([4, 2, 5]), np.array([2, 1, 3]))
    assert roots.tolist() == [0, 1, 1, 3, 1, 3]
