import base64
import hashlib
import json
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import jobs, personal_data, repeated_lines, token_counts, tool_calls, web_archive
from churnlens.llm.cuckoo import CuckooFilter
from tests.llm.texts import documents, odd_rows, sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The base kinds by a search of the whole text for their patterns."""
    found = {kind: [] for kind in BASE}
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            odd = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
            if (
                kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and odd % 10 == 0 or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found[kind].append(m.span())
    return found


def test_anchors_find_what_a_full_search_finds():
    # Invented fragments of addresses and numbers, put together at random.
    parts = ["1", "23", "456", "@", "+", ".", "-", " ", "a", "b@c.d", "(", ")", "4242424242424242", "1.2.3.4", "é", "%", "://", "token=", "5"]
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        spans = personal_data.find_spans(text)
        assert {kind: spans[kind] for kind in BASE} == plain_spans(text), text


def test_announced_identifiers_in_their_usual_forms():
    # All identifiers are invented for this test or are published examples.
    wanted = {
        "Account number: 12345678": "12345678", "IBAN: DE89 3704 0044 0532 0130 00": "DE89 3704 0044 0532 0130 00",
        "iban GB82 WEST 1234 5698 7654 32 BIC ABCDEF": "GB82 WEST 1234 5698 7654 32", '{"password": "hunter22"}': "hunter22",
        "SSN 078-05-1120.": "078-05-1120", "apiKey=abc12345": "abc12345", "\u0130 Passport No. X1234567": "X1234567", "token = 'ab12cd34'": "ab12cd34",
        "account notes: 12345678": None, "the account 12345678": None, "IBAN DE88 3704 0044 0532 0130 00": None, "password: letters": None,
    }
    for text, found in wanted.items():
        assert [text[a:b] for a, b in personal_data.find_spans(text)["account"]] == ([found] if found else []), text


def test_personal_data_of_odd_rows(spark):
    # The address, the number and the token are invented for this test.
    text = 'é x@mail.example https://joe:pw@host.example/a 4242 4242 4242 4242 token = "ab12cd34"'
    rows = {r["doc_id"]: r for r in personal_data.personal_data(documents(spark, [(50, text), (1, None), (2, "")])).collect()}
    assert rows[50][1:5] == (2, 0, 1, 0)
    found = [text[int(a):int(b)] for _, a, b in (span.split(":") for span in rows[50]["spans"].split(","))]
    assert found == ["x@mail.example", "pw@host.example", "4242 4242 4242 4242", "https://joe:pw@host.example", "ab12cd34"]
    assert rows[1]["spans"] == rows[2]["spans"] == "" and rows[1]["base_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_counts_equal_the_tokenizer(spark):
    tricky = ["a  b", "a\n\n b   c", " x", "x ", "it's  \t we'll", "<|endoftext|> a  <|endoftext|>b", "　  z\u0085q", "１２ ½ a\x1cb \x1c!", "日本 語"]
    draw = random.Random(2)
    tricky += ["".join(draw.choices(["a", " ", "\n", "\t", " ", "é", "'s", "9", "!", "<|endoftext|>", "\x1c", " "], k=12)) for _ in range(400)]
    rows = odd_rows() + [(100 + i, t) for i, t in enumerate(tricky)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = sorted(((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows), key=str)
    for dictionary in (3, 200_000):
        got = token_counts.count_tokens(documents(spark, rows), TOKENIZER, dictionary).collect()
        assert sorted(map(tuple, got), key=str) == wanted
    assert token_counts.count_tokens(documents(spark, []), TOKENIZER).isEmpty()


def test_cuckoo_filter_adds_and_forgets():
    draw = random.Random(3)
    keys = [draw.getrandbits(64) for _ in range(5000)]
    made = CuckooFilter.of(keys[:4000])
    assert all(k in made for k in keys[:4000])
    for k in keys[:2000]:
        made.remove(k)
    made = CuckooFilter.from_bytes(made.to_bytes())
    assert all(k in made for k in keys[2000:4000]) and sum(k in made for k in keys[:2000]) < 20


def plain_lines(rows):
    white = " \t\n\x0b\x0c\r"
    key = lambda line: line.strip(white).encode().lower().decode()
    held = {}
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else []:
            held.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or len(held[key(x)]) < 2 or min(held[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_lines, filter_bytes", [(100_000, 64 << 20), (3, 0), (30, 0)])
def test_lines_come_back_when_documents_are_deleted(spark, monkeypatch, shard_lines, filter_bytes):
    """With one filter in every task, and with many that meet the references of their shard."""
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(repeated_lines, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(repeated_lines, "PART_REFERENCES", 5)
    lines = [sentence(i, 4) for i in range(12)] + ["short", "éééééééééé", "ééééééééé", ""]
    draw = random.Random(4)
    rows = odd_rows() + [(20 + i, "\n".join(" " * (i % 3) + draw.choice(lines).upper() for _ in range(6))) for i in range(30)]
    first, later = [r for r in rows if (r[0] or 0) < 35], [r for r in rows if (r[0] or 0) >= 35]
    result = lambda some, index: sorted(map(tuple, repeated_lines.rewritten(documents(spark, some), index).collect()), key=str)
    index = repeated_lines.LineIndex.of(documents(spark, first))
    assert result(first, index) == plain_lines(first)
    index = index.insert(documents(spark, later))
    assert result(rows, index) == plain_lines(rows)
    gone = {8, 20, 21, 22, 23, 24, 25, 40, 41, 42}
    left = [r for r in rows if r[0] not in gone]
    index = index.delete(spark.createDataFrame([(i,) for i in gone], "doc_id bigint"))
    assert result(left, index) == plain_lines(left)
    assert result(left, index.compacted()) == plain_lines(left)
    assert index.size == index.shared.count()
    assert result([], repeated_lines.LineIndex.of(documents(spark, []))) == []


def test_filters_rule_out_single_lines_in_every_form(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 10)
    monkeypatch.setattr(repeated_lines, "PART_REFERENCES", 7)
    rows = [(i, "\n".join([f"only in document {i} {k}" for k in range(5)] + [f"shared by a few {i % 60}", "shared by all"])) for i in range(120)]
    index = repeated_lines.LineIndex.of(documents(spark, rows))
    assert index.shards == 7 and index.size == 61
    for tested in (index._ruled_out_everywhere(), index._ruled_out_by_shard()):
        assert 240 <= tested.count() < 250  # all references to shared lines, and next to no others


def test_changes_leave_other_lines_alone(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 10)
    rows = [(i, f"shared by two documents {i % 100}") for i in range(200)]
    index = repeated_lines.LineIndex.of(documents(spark, rows))
    more = index.insert(documents(spark, [(500, "a line that is new here"), (501, "a line that is new here\nshared by two documents 7")]))
    filters = lambda some: {r["shard"]: bytes(r["marks"]) for r in some.filters.collect()}
    before, after = filters(index), filters(more)
    assert len(before) == len(after) == 10 and sum(before[k] != after[k] for k in before) == 1
    lines = lambda some: {(bytes(r["line"]), r["first"], r["rows"]) for r in some.shared.collect()}
    assert len(lines(more) - lines(index)) == 2 and sorted(r[2] for r in lines(more))[-1] == 3


def test_archive_round_trip(spark, scratch):
    html = ["<p>é</p>", None, "", "x" * 70_000, "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n", "<p>é</p>"]
    pages = [(i, f"http://a.example/{i}\r\n" if i % 2 else None, h, "x") for i, h in enumerate(html)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, record_type string")
    index = web_archive.write_archive(table, f"file://{scratch}/warc", frame_bytes=1000)
    got = {int(r["record_id"]): r for r in web_archive.read_archive(index).collect()}
    assert len(got) == len(pages)
    for i, text in enumerate(html):
        data = (text or "").encode()
        largest = max(j for j, h in enumerate(html) if (h or "") == (text or ""))
        row = got[i]
        assert row["payload_bytes"] == len(data) and row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if i == largest else ("revisit", str(largest)))
        assert row["payload"] == (bytearray(data) if i == largest else None)
    one = web_archive.read_records(index.where("record_id = '3'")).collect()
    assert [bytes(r["payload"]).decode() for r in one] == [html[3]]
    assert web_archive.read_archive(web_archive.write_archive(table.limit(0), f"{scratch}/none")).isEmpty()


def test_archive_of_pages_without_or_with_repeated_ids(spark, scratch):
    rows = [(None, "a", "<p>same</p>"), (None, None, "<p>own</p>"), (5, "b", "<p>same</p>"), (5, "b", "<p>same</p>"), (4, "c", "<p>same</p>")]
    rows += [(100 + i, "d", sentence(i, 300)) for i in range(60)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = [(r["page_id"], r["record_type"], r["refers_to"]) for r in jobs.archived_pages(spark, scratch).collect()]
    wanted = [(None, "revisit", 5), (None, "response", None), (5, "response", None), (5, "response", None), (4, "revisit", 5)]
    assert sorted(got, key=str) == sorted(wanted + [(100 + i, "response", None) for i in range(60)], key=str)
    index = web_archive.write_archive(spark.read.parquet(f"{scratch}/pages.parquet"), f"{scratch}/warc", frame_bytes=2000)
    tasks = web_archive.read_archive(index, task_bytes=10_000).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Invented tool calls; some are broken on purpose.
    schemas = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "by": {"type": "string", "enum": ["a", "b"]}},
                        "required": ["q"], "additionalProperties": False}}
    chain = [(2, f"c{i}", f"c{i - 1}" if i else None, "find", '{"q":"x"}') for i in range(37)]
    calls = chain + [
        (1, "a", None, "find", '{"n": 1, "q": "é"}'), (1, "a", None, "find", '{"n": 1, "q": "é"}'), (1, "b", "a", "find", '{"n": 1.5, "z": 0, "by": "c"}'),
        (1, "c", "gone", "lost", "{}"), (1, "d", "e", "find", '{"q":""}'), (1, "e", "d", "find", '{"q":""}'), (1, "f", "e", "find", '{"q":""}'),
        (1, "g", None, None, "no json"), (1, "h", None, "find", None), (None, "i", None, "find", "{}"), (1, None, None, "find", "{}"),
    ]
    results = [(1, "a", "yes"), (1, "a", "yes"), (1, "z", None), (2, "c5", "five"), (None, "a", "x")]
    got = tool_calls.linked_calls(
        spark.createDataFrame(calls, "conv_id bigint, call_id string, parent_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id bigint, call_id string, content string"), schemas,
    ).collect()
    rows = {(r["conv_id"], r["call_id"]): r for r in got}
    assert len(got) == len(rows) == 37 + 9
    assert [rows[2, f"c{i}"]["depth"] for i in range(37)] == list(range(37))
    assert {k: r["status"] for (c, k), r in rows.items() if c == 1} == {
        "a": "linked", "b": "invalid", "c": "invalid", "d": "circular", "e": "circular", "f": "circular", "g": "invalid", "h": "invalid", "z": "no call",
    }
    assert rows[1, "b"]["errors"] == ["by: not allowed", "n: not integer", "q: missing", "z: unknown"] and rows[1, "b"]["depth"] == 1
    assert rows[1, "c"]["errors"] == ["unknown tool"] and rows[1, "g"]["errors"] == rows[1, "h"]["errors"] == ["not a JSON object"]
    wanted = {"arguments": {"n": 1, "q": "é"}, "call_id": "a", "name": "find", "result": "yes"}
    assert rows[1, "a"]["json"] == json.dumps(wanted, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
