"""Finding licence statements with ordered signature rules, in one pass of built-in functions.

A text is read once, for its words. A rule's regular expression runs only on the few words around
its keyword, so the cost follows the number of keywords met and not the number of rules.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tallymill.llm.license_rules import MAX_KEYWORD_DISTANCE, RULES, Rule

# Digits, small letters and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_IS_CONTAINED = """other.first_word <= own.first_word AND own.last_word <= other.last_word
    AND (other.first_word < own.first_word OR own.last_word < other.last_word)"""
_IS_OUTRANKED = """other.first_word <= own.last_word AND own.first_word <= other.last_word
    AND other.rule < own.rule"""


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``matches``, ``detections`` and ``score``.

    ``matches`` holds every place at which a rule matches: the ``rule`` (its index), its ``label``
    and ``confidence``, and the ``first_word`` and ``last_word``, counted from 0. ``detections`` is
    what is left once overlaps are resolved. First a match that lies inside a longer one goes. Then
    a match goes if it shares a word with a remaining one of an earlier rule. ``score`` is the
    highest confidence among the detections, or 0.

    A null or empty text has no words and no matches. Null ids and repeated rows pass through. An
    empty table gives no rows, and other columns are ignored. Nothing is shuffled, and the work is
    linear in the length of a text however many matches it has.
    """
    lowered = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    scan = _bind_variables(
        """named_struct(
            'n_words', bigint(size(words)),
            'matches', flatten(found),
            'detections', kept,
            'score', coalesce(array_max(kept.confidence), 0D))""",
        words=f"regexp_extract_all({lowered}, {_quote_literal(_WORD)}, 0)",
        found=_matches_by_keyword(rules),
        outermost=_without("found", _IS_CONTAINED),
        kept=f"flatten({_without('outermost', _IS_OUTRANKED)})",
    )
    # Unlike a projection, a generator is evaluated once however its columns are used later on.
    return docs.select("doc_id", "text").selectExpr("doc_id", f"inline(array({scan}))")


def _matches_by_keyword(rules: Sequence[Rule]) -> str:
    """SQL for a list of matches for each keyword among ``words``, in the order of the text."""
    attempts: dict[str, list[str]] = {}
    for number, rule in enumerate(rules):
        whole_words = _quote_literal(f"(?<![^ ])(?:{rule.pattern})(?![^ ])")
        attempts.setdefault(_quote_literal(rule.keyword), []).append(
            f"named_struct('rule', {number}, 'label', {_quote_literal(rule.label)}, 'confidence',"
            f" {rule.confidence}D, 'phrase', regexp_extract(context, {whole_words}, 0))"
        )
    cases = " ".join(
        f"WHEN {key} THEN array({', '.join(own)})" for key, own in attempts.items()
    )
    matches = _bind_variables(
        f"""transform(
            filter(CASE words[place] {cases} END, tried -> tried.phrase != ''),
            hit -> named_struct(
                'rule', hit.rule, 'label', hit.label, 'confidence', hit.confidence,
                'first_word', place - regexp_count(substring_index(hit.phrase, '@', 1), ' '),
                'last_word', place + regexp_count(substring_index(hit.phrase, '@', -1), ' ')))""",
        context=f"""concat_ws(' ',
            slice(words, greatest(place - {MAX_KEYWORD_DISTANCE}, 0) + 1, least(place, {MAX_KEYWORD_DISTANCE})),
            concat('@', words[place]),
            slice(words, place + 2, {MAX_KEYWORD_DISTANCE}))""",
    )
    places = f"filter(sequence(0, size(words)), n -> get(words, n) IN ({', '.join(attempts)}))"
    return f"transform({places}, place -> {matches})"


def _without(lists: str, condition: str) -> str:
    """SQL for ``lists`` less each match ``own`` that meets ``condition`` with some match ``other``.

    Matches can overlap only if their keywords are close, so only the nearest lists are searched.
    """
    nearby = f"flatten(slice({lists}, greatest(n - {2 * MAX_KEYWORD_DISTANCE}, 0) + 1, {4 * MAX_KEYWORD_DISTANCE + 1}))"
    survivors = f"filter(hits, own -> NOT exists({nearby}, other -> {condition}))"
    return f"transform({lists}, (hits, n) -> {survivors})"


def _bind_variables(body: str, **values: str) -> str:
    """SQL for ``body``, in which each of ``values``, computed once and in turn, has its name."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
