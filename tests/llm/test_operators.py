"""The training-text operators on small tables made up for these tests, odd rows included."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from ledgermig.llm import (decontaminate, exact_dedup, html_text, language_id, personal_data, pieces, quality, sharding,
                           simhash, token_files)

SCHEMA = "doc_id long, text string, lang string, shard string, key string, `maybe` int"
PROSE = "The ferry sailed again on Monday after eleven weeks in the dry dock and the shops were glad about it"


def table(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", "s", "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, blank and very long texts, copies, repeated rows and clashing column names."""
    texts = [None, "", " \n\t", PROSE, PROSE.replace(" ", "  "), PROSE, "word " * 30_000, "x" * 50_000, "日本語 🙂 ▁ é"]
    docs = table(spark, texts)
    return docs.unionByName(docs.where("doc_id = 3"))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_gapless(odd, empty):
    rows = sharding.shard_rows(odd, shards=3, blocks=8).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)]
    assert [len(s) for s in slots] == [4, 3, 3] and all(s == list(range(len(s))) for s in slots)
    assert sharding.shard_rows(empty, shards=3).count() == 0


def test_hypergeometric_counts_follow_the_law():
    rng = np.random.default_rng(1)
    drawn = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)])
    assert abs(drawn.mean() - 6) < 0.15 and abs(drawn.var() - 20 * .3 * .7 * 80 / 99) < 0.35
    matrix = np.array(sharding.communication_matrix([5, 0, 9], [5, 5, 4], 3))
    assert matrix.sum(0).tolist() == [5, 5, 4] and matrix.sum(1).tolist() == [5, 0, 9] and (matrix >= 0).all()


def test_exact_copies_match_brute_force(odd, empty):
    found = exact_dedup.find_copies(odd).collect()
    groups = {}
    for row in odd.collect():
        groups.setdefault(re.sub(r"[ \t-\r]", "", row["text"] or ""), []).append((-len(row["text"] or ""), row["doc_id"]))
    for text, members in groups.items():
        mine = [r for r in found if r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()]
        assert sorted(r["doc_id"] for r in mine) == sorted(i for _, i in members)
        assert {r["keep_id"] for r in mine} == {min(members)[1]} and {r["group_size"] for r in mine} == {len(members)}
        assert sum(r["kept"] for r in mine) == 1
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns and kept.count() == len(groups)
    assert exact_dedup.find_copies(empty).count() == 0 and exact_dedup.drop_copies(empty).count() == 0


def test_near_copies_match_brute_force(spark, odd, empty):
    rng = np.random.default_rng(2)
    prints = {int(x) for x in rng.integers(-2**63, 2**63 - 1, 40)}
    for x in list(prints):
        for _ in range(6):  # chains of neighbours, up to three bits apart
            for bit in rng.choice(63, rng.integers(1, 4), replace=False):
                x ^= 1 << int(bit)
            prints.add(x)
    grouped = simhash.group_prints(spark.createDataFrame([(x,) for x in prints], "fp long"))
    roots = {r["fp"]: r["root"] for r in grouped.collect()}
    expected = {x: x for x in prints}
    for _ in prints:
        new = {a: min(expected[b] for b in prints if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3) for a in prints}
        if new == expected:
            break
        expected = new
    assert roots == expected
    found = {r["doc_id"]: r for r in simhash.find_near_copies(odd).collect()}
    assert found[0]["fingerprint"] == "0" * 16 and found[2]["component_id"] == 0 and found[5]["component_id"] == 3
    kept = simhash.drop_near_copies(odd)
    assert kept.columns == odd.columns and kept.count() == len({r["component_id"] for r in found.values()})
    assert simhash.find_near_copies(empty).count() == 0


def test_full_buckets_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 30)
    prints = [0, *[1 << i for i in range(40)]]
    grouped = simhash.group_prints(spark.createDataFrame([(x,) for x in prints], "fp long"))
    assert {r["root"] for r in grouped.collect()} == {0}


def test_personal_data(spark, odd, empty):
    text = "Write to ann@mail.example.com, call +1 (377) 555-0271 or 10.0.0.300 and 10.0.0.3; 4111 1111 1111 1111"
    docs = table(spark, [text, None, "9" * 20_000])
    rows = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in rows[0]] == [
        ("email", "ann@mail.example.com"), ("phone", "+1 (377) 555-0271"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111")]
    assert rows[1] == [] and rows[2] == []
    clean = personal_data.sanitise(docs).where("doc_id = 0").first()
    assert clean["text"] == "Write to [EMAIL], call [PHONE] or 10.0.0.300 and [IP]; [CARD]" and clean["key"] == "k"
    assert personal_data.find_personal_data(odd).count() == odd.count() and personal_data.find_personal_data(empty).count() == 0


def test_terms_that_disclose_an_entity_are_marked(spark):
    plain = [f"Common text about number words and common things {chr(97 + i % 26)}" for i in range(60)]
    telling = [f"Common zanzibarist {w} wrote from ann@mail.example.com" for w in ("happily", "sadly", "slowly", "often")]
    rows = personal_data.find_personal_data(table(spark, plain + telling)).collect()
    terms = {s["value"].lower() for r in rows for s in r["spans"] if s["kind"] == "term"}
    assert "zanzibarist" in terms and "common" not in terms


def test_terms_far_from_the_entity_are_marked(spark):
    def filler(i):
        return " ".join(f"{a}{b}{chr(97 + i)}word" for a in "abcdef" for b in "ghijk")

    plain = [f"Common {filler(i % 20)}" for i in range(60)]
    # Made-up letters, and near copies of one letter.
    letters = [f"Common letter of Zanzibarist. {filler(i)} ann@mail.example.com" for i in range(6)]
    copies = [f"Common quokkafriend. {filler(21)} {filler(22)} {i} bob@mail.example.com" for i in range(6)]
    rows = personal_data.find_personal_data(table(spark, plain + letters + copies)).collect()
    terms = {s["value"].lower() for r in rows for s in r["spans"] if s["kind"] == "term"}
    assert "zanzibarist" in terms and not terms & {"common", "quokkafriend"}


def test_leaks_with_changed_parameters(spark, odd, empty):
    item = "A train leaves the old station with 120 people and after 3 stops only 45 people remain inside it"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "He has 5 red pens and 5 blue pens and then he buys 5 green pens")], "item_id long, text string")
    changed = item.replace("120", "200").replace("3", "7").replace("45", "60")
    # One value of the question would have to stand for three values of this text.
    crossed = "He has 5 red pens and 7 blue pens and then he buys 9 green pens"
    docs = table(spark, [PROSE, f"{PROSE}. {item}. {PROSE}", f"{PROSE} {changed}", crossed, None])
    found = {r["id"]: r["reworded"] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {1: False, 2: True}
    kept = decontaminate.drop_leaks(docs, benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4] and kept.columns == docs.columns
    assert decontaminate.find_leaks(odd, benchmark).count() == 0 and decontaminate.find_leaks(empty, benchmark).count() == 0


def test_short_and_number_items_are_found_inside_documents(spark):
    items = ["Who wrote Hamlet?", "Compute 12 + 7 * 3 - 4 / 2", "Why do cats purr"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, [*[f"{PROSE}. {item} {PROSE}" for item in items], f"{PROSE}. Who wrote Macbeth? {PROSE}",
                         f"{PROSE}. Compute 13 + 7 * 3 - 4 / 2 {PROSE}"])
    assert {(r["id"], r["item"], r["reworded"]) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {
        (0, 0, False), (1, 1, False), (2, 2, False)}
    assert sorted(r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()) == [3, 4]


def test_one_contradicting_value_does_not_hide_a_copied_item(spark):
    item = f"She paid 5 coins for the bread. {PROSE}. Then she paid 5 coins for the milk and went home"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontaminate.find_leaks(table(spark, [item.replace("5 coins for the milk", "7 coins for the milk")]), benchmark).collect()
    assert [(r["item"], r["reworded"]) for r in found] == [(1, True)] and 0.5 < found[0]["share"] < 1


def test_copies_in_other_letters_and_spacing_are_found(spark):
    german = "Am Abend ging der Bauer mit seinem Hund über die Brücke zum Markt und kaufte dort Brot, Käse und Wein für das Fest"
    english = "We saw that Anna and Peter met Maria near Berlin before Oskar took Paula home"
    benchmark = spark.createDataFrame([(1, german), (2, english)], "item_id long, text string")
    texts = [german.lower(), german.upper(), german.replace(" ", "  "), german.replace(" ", "\r\n"), english.lower(),
             german.replace("Hund", "Esel"), PROSE]
    found = {(r["id"], r["item"]): r["reworded"] for r in decontaminate.find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {(0, 1): False, (1, 1): False, (2, 1): False, (3, 1): False, (4, 2): False, (5, 1): True}


def test_languages(spark, odd, empty):
    english, german = PROSE, "Die Fähre fuhr am Montag nach elf Wochen im Dock wieder und die Läden freuten sich darüber sehr"
    docs = table(spark, [english, german] * 5, ["en", "de"] * 5)
    identify = language_id.Identifier(language_id.learn_profiles(docs))
    assert identify("the shops and the ferry")[0] == "en" and identify("und die Fähre freuten sich")[0] == "de"
    assert identify(None) == identify("12 !?") == ("und", 0.0)
    assert language_id.keep_identified(odd).count() == odd.count() - 3
    assert language_id.keep_identified(empty).count() == 0


def test_main_text():
    page = """<nav><a href=/>Home</a></nav><script>var t = "</p>";</script><article><h1>Fish &amp; chips</h1><p>One<b>two</b><br>three
    <div class="ad">Buy</div><p>Ok.</article><div id="comments"><p>A long comment by a reader who has much to say about fish</div>"""
    assert html_text.main_text(page) == "Fish & chips Onetwo three Ok."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


def test_wrappers_do_not_hide_the_article():
    text = f"<p>{PROSE}</p><p>Ok, {PROSE}</p>"
    for name in ("has-sidebar", "no-comments", "category-social"):
        assert html_text.main_text(f'<div class="{name}">{text}</div>') == f"{PROSE} Ok, {PROSE}"
    comments = f"<div class=comments><article><p>{PROSE} too</p></article></div>"
    for tag in ("article", "main"):
        page = f"<div class=sidebar><p>{PROSE} aside</p><{tag}>{text}</{tag}></div>"
        assert html_text.main_text(page) == f"{PROSE} Ok, {PROSE}"
    assert html_text.main_text(f"<article>{text}</article>{comments}") == f"{PROSE} Ok, {PROSE}"


def test_word_counts_decide_where_the_markup_says_nothing():
    edges = "<div>Welcome to our shop, dear customers</div>{}<div>Copyright 2020 The Company. All rights reserved.</div>"
    assert html_text.main_text(edges.format(f"<div>{PROSE}</div><div>{PROSE}.</div>")) == f"{PROSE} {PROSE}."
    linked = "Linked words about the ferry and all the people on it"
    assert html_text.main_text(f"<div class=text><p>{PROSE}</p><p><a href=/x>{linked}</a></p><p>{PROSE}</p></div>") == f"{PROSE} {linked} {PROSE}"
    story = f"<h1>The ferry</h1><p>{PROSE}</p><p>He laughed.</p><p>{PROSE}</p>"
    for page in (story, f"<form id=page><div>{story}</div></form>"):  # a form around the whole page
        assert html_text.main_text(page) == f"The ferry {PROSE} He laughed. {PROSE}"
    assert html_text.main_text(f"<article><p>One.</p></article><form><p>{PROSE}</p></form>") == "One."
    assert html_text.main_text("<p>Hi</p>") == "Hi"


def test_page_texts_of_odd_tables(spark):
    long_page = "<article>" + f"<p>{PROSE}</p>" * 20_000 + "</article>"
    rows = [(1, None), (2, ""), (3, f"<p>{PROSE}</p>"), (3, f"<p>{PROSE}</p>"), (4, long_page)]
    pages = spark.createDataFrame(rows, "page_id int, html string")
    found = pages.select("page_id", html_text.extract(pages.html).alias("text")).collect()
    assert sorted((r["page_id"], len(r["text"])) for r in found) == [
        (1, 0), (2, 0), (3, len(PROSE)), (3, len(PROSE)), (4, 20_000 * (len(PROSE) + 1) - 1)]
    assert pages.limit(0).select(html_text.extract(pages.html)).count() == 0


def test_open_and_custom_elements_do_not_swallow_the_article():
    article = f"<article><p>{PROSE}</p></article>"
    for before in ('<svg class="icon" />', "<svg><path d=''>", "<button class=menu>", "<select><option>", "<button-group></button-group>",
                   "<title-bar></title-bar>", "<svg><text>No</text></svg>", "<svg><foreignObject><p>No</p></foreignObject></svg>"):
        assert html_text.main_text(f"<div>{before}</div>{article}") == PROSE
        assert html_text.main_text(f"{before}{article}<button>Ok</button><select><option>1</select><svg></svg>") == PROSE
    assert html_text.main_text("<article><p>Press <button><div>this</div></button>or <svg/>that</p></article>") == "Press or that"


def test_token_files_round_trip(spark, odd, empty, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(odd, str(tmp_path / "ids"), file, bytes_per_file=100_000)
    rows = {r["id"]: r for r in token_files.read_tokens(spark, str(tmp_path / "ids")).collect()}
    start, tokenizer = 0, Tokenizer.from_file(file)
    for doc_id, text in sorted((r["doc_id"], r["text"]) for r in odd.collect() if r["doc_id"] != 3):
        start = rows[doc_id]["start"]
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (rows[doc_id]["n_tokens"], rows[doc_id]["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))
    assert start > 0 and rows[0]["start"] == 0
    token_files.write_tokens(empty, str(tmp_path / "none"), file)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_damaged_frame_is_noticed():
    content = b"".join(f + token_files.SEPARATOR for f in token_files.frames([(7, b"\1\0\0\0" * 9), (None, b"\2\0\0\0")]))
    file = token_files.TokenFile(len(content), lambda at, size: content[at:at + size])
    assert file[0].tolist() == [1] * 9 and file[1].tolist() == [2] and [i for i, _ in file] == [7, None]
    broken = content[:6] + bytes([content[6] ^ 1]) + content[7:]
    with pytest.raises(ValueError):
        token_files.TokenFile(len(broken), lambda at, size: broken[at:at + size])[0]


def test_pieces_equal_the_library(spark, odd, empty):
    from sentencepiece import SentencePieceProcessor

    model = pieces.piece_model()
    library = SentencePieceProcessor(model_proto=model)
    texts = [PROSE, "  two   spaces ", "unbelievably,fast\n\nfoo_bar(x);", "ñandú 漢字 aaaa", "", "hahahaha"]
    encoded = pieces.Pieces(model).encoder(texts)
    assert [np.frombuffer(e, "<i4").tolist() for e in encoded] == library.encode(texts)
    assert {r["restored"] for r in pieces.encode_documents(odd, model).collect()} == {True}
    assert pieces.encode_documents(empty, model).count() == 0


def test_quality_learns_and_scores_odd_texts(spark, odd, empty):
    good = [f"{PROSE} {i}".encode() for i in range(40)]
    bad = [("%%% ### " * (5 + i)).encode() for i in range(40)]
    network = quality.fit(good + bad, np.array([1] * 40 + [0] * 40, np.float32))
    assert (quality.probability([PROSE.encode() * 9, b"### %%% ### %%% " * 30], network) > 0.5).tolist() == [True, False]
    scores = [r[0] for r in odd.select(quality.quality(odd["text"], network)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.probability([b"a"], quality.learn_quality(empty, labels)).tolist() == [0.5]
