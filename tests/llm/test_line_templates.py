from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from foldcraft.llm import leaf_search, totals
from foldcraft.llm.line_templates import drop_template_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PLAIN_TEXT,
    make_documents,
    make_edge_case_documents,
    random_words,
    rows_of,
    words_of,
)


def templates_of(line: str) -> set[tuple]:
    tokens = words_of(line)
    word_positions = [
        position
        for position, token in enumerate(tokens)
        if not re.search("[0-9]", token)
    ]
    maskable_positions = [position for position in word_positions if position >= 2]
    templates = {tuple(tokens)}
    for wildcard_positions in (
        subset
        for count in range(len(maskable_positions) + 1)
        for subset in combinations(maskable_positions, count)
    ):
        constant_positions = set(word_positions) - set(wildcard_positions)
        if constant_positions and 10 * len(constant_positions) >= 6 * len(
            word_positions
        ):
            templates.add(
                tuple(
                    token if position in constant_positions else None
                    for position, token in enumerate(tokens)
                )
            )
    return templates if tokens else set()


def test_masks_variable_fields_and_preserves_prose(spark):
    bodies = [
        " ".join(random_words(seed, 12))
        + "\n\n"
        + " ".join(random_words(-seed - 50, 30))
        for seed in range(6)
    ]
    names = random_words(99, 12)
    # Synthetic boilerplate.
    texts = [
        f"Posted by {names[i]} in the forum {names[i + 6]} with love\n{body}\nPage {i} of this site\nThe end"
        for i, body in enumerate(bodies)
    ]
    result = rows_of(drop_template_lines(make_documents(spark, texts)))
    assert [(row.text, row.n_lines, row.n_dropped_lines) for row in result] == [
        (body, 5, 3) for body in bodies
    ]
    assert result[0].templates == [
        "Posted by <*> in the forum <*> with love",
        "Page <*> of this site",
        "The end",
    ]


def test_detects_non_adjacent_variable_tokens(spark):
    def make_line(seed: int, variable_tokens: list[str]) -> str:
        words = random_words(seed, 60)
        words[5::12] = variable_tokens
        return " ".join(words)

    frequent_texts, infrequent_texts = (
        [make_line(num_docs, random_words(100 + i, 5)) for i in range(num_docs)]
        for num_docs in (5, 4)
    )
    infrequent_texts[0] += "\n" + make_line(4, random_words(200, 5))
    result = rows_of(
        drop_template_lines(make_documents(spark, frequent_texts + infrequent_texts))
    )
    assert [row.text for row in result] == [""] * 5 + infrequent_texts
    assert result[0].templates == [make_line(5, ["<*>"] * 5)]


def test_tokens_with_digits_do_not_count_toward_wildcard_limit(spark):
    names = random_words(7, 10)
    # Synthetic boilerplate.
    texts = [
        f"Last updated 2024-03-0{i} 12:00:0{i}\n{i} {i}.5 {i}%\n"
        f"Posted by {names[i]} in the forum {names[i + 5]} on 2024-03-0{i} with much love\n"
        f"Seen by {names[i]} on {i}/3 at {i}:00 +0{i} #{i}"
        for i in range(5)
    ]
    result = rows_of(drop_template_lines(make_documents(spark, texts)))
    assert [row.text for row in result] == [f"{i} {i}.5 {i}%" for i in range(5)]
    assert result[0].templates == [
        "Last updated <*> <*>",
        "Posted by <*> in the forum <*> on <*> with much love",
        "Seen by <*> on <*> at <*> <*> <*>",
    ]


@pytest.mark.parametrize("tile_patterns", [4, 1000])
def test_frequent_words_can_be_wildcards_regardless_of_tile_size(
    spark, monkeypatch, tile_patterns
):
    monkeypatch.setattr(leaf_search, "TILE_PATTERNS", tile_patterns)
    lines = [
        " ".join(["of", "the", *random_words(seed, 8, vocabulary=5)])
        for seed in range(250)
    ]
    counts = Counter(template for line in lines for template in templates_of(line))
    frequent_templates = [
        {template for template in templates_of(line) if counts[template] >= 5}
        for line in lines
    ]
    result = rows_of(drop_template_lines(make_documents(spark, lines)))
    assert [row.text for row in result] == [
        "" if templates else line for line, templates in zip(lines, frequent_templates)
    ]
    for row, templates in zip(result, frequent_templates):
        assert set(row.templates) <= {
            " ".join(token or "<*>" for token in template) for template in templates
        }
    assert any(frequent_templates) and not all(frequent_templates)


def test_dropped_lines_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(totals, "BLOCK_BYTES", 2000)
    lines = [
        " ".join(random_words(seed, seed % 11, vocabulary=5)).replace(
            "u", f"n{seed % 7}"
        )
        for seed in range(1500)
    ]
    texts = [
        "\n".join(lines[start : start + 5] + lines[start : start + 1])
        for start in range(0, 1500, 5)
    ]
    counts = Counter(
        template
        for text in texts
        for template in set().union(*map(templates_of, text.split("\n")))
    )
    retained_lines = {
        line
        for line in lines
        if all(counts[template] < 3 for template in templates_of(line))
    }
    result = rows_of(drop_template_lines(make_documents(spark, texts), min_documents=3))
    assert [row.text for row in result] == [
        "\n".join(filter(retained_lines.__contains__, text.split("\n")))
        for text in texts
    ]
    assert 200 < sum(row.n_dropped_lines for row in result) < 1200


def test_edge_case_rows(spark):
    result = drop_template_lines(
        make_edge_case_documents(spark), min_documents=2
    ).collect()
    expected = (
        (doc_id, "" if text in (None, PLAIN_TEXT) else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter(row[:2] for row in result) == Counter(expected)


def test_input_without_tokens(spark):
    assert [
        row.text
        for row in rows_of(drop_template_lines(make_documents(spark, [None, " \n"])))
    ] == ["", " \n"]


def test_empty_input(spark):
    assert drop_template_lines(make_documents(spark, [])).count() == 0
