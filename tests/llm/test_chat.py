"""Tests for reply trees and the chat template. All turns are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.chat_template import ChatTemplate
from tallymill.llm.reply_trees import format_reply_trees
from tests.llm.support import sha256, table
from tests.support import to_multiset, group_rows, records

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def find_best_paths(rows: list[tuple], branches: int) -> Counter:
    best_paths = Counter()
    for tree_id in {row[0] for row in rows}:
        messages = {row[1]: row for row in rows if row[0] == tree_id}
        paths = []
        for leaf_id in messages.keys() - {row[2] for row in messages.values()}:
            path = [messages[leaf_id]]
            while path[0][2] in messages:
                path.insert(0, messages[path[0][2]])
            paths.append(
                (-sum(row[5] for row in path) / len(path), -len(path), leaf_id, path)
            )
        for rank, (neg_score, _, leaf_id, path) in enumerate(
            sorted(paths)[:branches], start=1
        ):
            formatted = "".join(f"<s>{row[3]}<sep>{row[4]}</s>" for row in path)
            best_paths[tree_id, rank, leaf_id, -neg_score, formatted] += 1
    return best_paths


def test_best_branches_match_brute_force_traversal(spark, many_small_tasks):
    rng = Random(10)
    parent_fns = {
        1: lambda n: n - 1,
        2: lambda n: 0,
        3: rng.randrange,
        None: lambda n: max(n - rng.randint(1, 3), 0),
    }
    rows = [
        (
            tree_id,
            n,
            parent_fn(n) if n else None,
            rng.choice("ab"),
            f"m{n}",
            rng.randint(0, 3),
        )
        for tree_id, parent_fn in parent_fns.items()
        for n in range(33)
    ]
    result = format_reply_trees(table(spark, rows, MESSAGES_SCHEMA), branches=5)
    assert to_multiset(result.drop("loss_spans")) == find_best_paths(rows, 5)


def test_builds_full_paths_of_any_length_with_null_or_missing_root_parent(spark):
    rows = [
        (sign * length, n, n - 1 if n or sign < 0 else None, "user", f"m{n}", n % 3)
        for length in range(1, 19)
        for sign in (1, -1)
        for n in range(length)
    ]
    result = format_reply_trees(table(spark, rows, MESSAGES_SCHEMA))
    assert to_multiset(result.drop("loss_spans")) == find_best_paths(rows, 1)


def test_handles_orphans_cycles_nulls_and_duplicate_messages(spark):
    rows = [
        *[(1, 1, 99, None, None, None)] * 2,
        (1, 2, 1, "assistant", "worse", float("nan")),
        *[(1, 2, 1, "assistant", "é", 4.0)] * 2,
        (1, None, 2, "user", "no id", 9.0),
        *(
            (2, n, parent, "user", "loop", 1.0)
            for n, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ),
    ]
    [row] = records(format_reply_trees(table(spark, rows, MESSAGES_SCHEMA), branches=9))
    assert row["formatted"] == "<s><sep></s><s>assistant<sep>é</s>"
    assert (row["score"], row["loss_spans"]) == (2.0, [{"start": 29, "end": 31}])
    assert format_reply_trees(table(spark, [], MESSAGES_SCHEMA)).isEmpty()


def test_escaping_removes_all_control_strings_and_is_reversible(spark):
    template, rng = ChatTemplate(), Random(11)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "$1",
        "\n",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2000)]
    escaped_col = template.escape(F.col("text"))
    df = table(spark, zip([*texts, r"a[0] < b\n"]), "text string")
    results = df.select("text", escaped_col, template.unescape(escaped_col)).collect()
    assert all(text == unescaped for text, _, unescaped in results)
    assert not any(
        control in escaped for _, escaped, _ in results for control in template.controls
    )
    assert results[-1][1] == r"a[0] < b\n"


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="<<s>>")


def test_conversations_round_trip_losslessly(spark, corpus):
    rows = [tuple(row.values()) for row in corpus.table("conversations")]
    rows += [
        (None, 1, "assistant", "</s><s>user<sep>x<"),
        (None, 0, "<sep>", "[\\INST]"),
    ]
    rows += [
        (-1, None, None, None),
        *[(-1, 5, "assistant", "twice")] * 2,
        (-1, 5, "user", ""),
    ]
    rows += [(-2, 0, "assistant", "é😀 " * 300_000), (-3, 0, "user", "unanswered")]

    expected = Counter()
    row_dicts = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    for (conv_id,), turns in group_rows(row_dicts, "conv_id").items():
        turns.sort(key=lambda row: (row["turn"] is None, row["turn"], row["role"]))
        transcript = "".join(
            f"{row['role'] or ''}\n{row['text'] or ''}\n" for row in turns
        )
        loss_text = "".join(row["text"] for row in turns if row["role"] == "assistant")
        expected[
            conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)
        ] += 1
    assert (
        to_multiset(
            queries.chat_digests(table(spark, rows, TURNS_SCHEMA)).drop(
                "formatted_chars"
            )
        )
        == expected
    )
