"""Licences in the headers of source files."""

import textwrap

import pytest

from tarmac.llm.license_rules import RULES, SENTENCES, scan_licences

MIT = [SENTENCES["mit-grant"], SENTENCES["mit-notice"]]
BSD = [SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]


def licences(spark, texts):
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "doc_id", "text")
    return [row["licences"] for row in rows.orderBy("id").collect()]


def comment(paragraphs, first, sign, last, width):
    """A header as in source files: wrapped, each line behind ``sign``."""
    lines = [line for paragraph in paragraphs for line in [*textwrap.wrap(paragraph, width), ""]]
    return "\n".join([*first, *(f"{sign} {line}".rstrip() for line in lines), *last, "code();"])


@pytest.mark.parametrize("first, sign, last", [([], "//", []), ([], "#", []), (["/*"], " *", [" */"]), ([], "", [])])
def test_headers_in_comments(spark, first, sign, last):
    texts = []
    for width in range(30, 100, 7):  # every width wraps the sentences elsewhere
        texts.append(comment(["Copyright (c) 2020 Some Name", *MIT], first, sign, last, width))
        texts.append(comment(["Copyright 2020 Some Name. All rights reserved.", *BSD], first, sign, last, width))
    assert licences(spark, texts) == [["MIT"], ["BSD-3-Clause"]] * (len(texts) // 2)


def test_grant_right_below_a_copyright_line(spark):
    grant = "\n// ".join(textwrap.wrap(" ".join(MIT), 60))
    assert licences(spark, [f"// Copyright (c) 2020 Some Name\n//\n// {grant}", f"// Copyright Some Name\n// {grant}"]) == [["MIT"]] * 2


def test_names_of_projects(spark):
    own = BSD[3].replace("the copyright holder", "the Some Name University")
    free = "Thing is free software; " + SENTENCES["gpl2-terms"] + " " + SENTENCES["version-2"]
    assert licences(spark, ["\n".join([*BSD[:3], own]), free]) == [["BSD-3-Clause"], ["GPL-2.0-or-later"]]


def test_licences_wrapped_at_any_word(spark):
    """A line break within a sentence never hides it, whichever words it stands between."""
    wanted, texts = [], []
    for licence, parts in RULES:
        words = " ".join(SENTENCES[s] for s in parts).split()
        for at in range(1, len(words)):
            wanted.append([licence])
            texts.append("// " + " ".join(words[:at]) + "\n// " + " ".join(words[at:]))
    found = licences(spark, texts)
    assert [(text, got) for text, got, want in zip(texts, found, wanted) if got != want] == []


def test_long_texts_and_empty_tables(spark):
    texts = ["\n" * 200_000 + "Released under the MIT License.", "-\n" * 100_000, "word\n" * 100_000]
    assert licences(spark, texts) == [["MIT"], [], []]
    assert licences(spark, []) == []


def test_rules_use_known_sentences_once():
    assert {s for _, parts in RULES for s in parts} == set(SENTENCES)
