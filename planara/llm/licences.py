"""Licence detection with a positional index of rare words, implemented in pure Spark SQL.

The first pass computes the document frequency of each key-phrase word. The words with the highest inverse document
frequency become each template's anchors, and the index maps an anchor to its offsets in the templates. In the second
pass, every anchor in a file votes for candidate template start positions; where all anchors of a template agree, its
key phrases are verified. Anchors are required words, so the frequencies affect verification cost but not recall.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.functions.literals import Sql, double, string
from planara.llm.columns import with_struct_fields, text_or_empty
from planara.llm.licence_templates import MENTIONS, NOTICES, LicenceTemplate
from planara.plans.frames import let

# Words are runs of ASCII alphanumerics and non-ASCII characters. A-Z is lowercased; non-word characters become spaces.
_ASCII = "".join(map(chr, range(128)))
_FOLDED = "".join(char.lower() if char.isalnum() else " " for char in _ASCII)
_ANCHORS_PER_TEMPLATE = 3
# A mention names a licence but does not state that it applies.
_MENTION_SCORE = 0.5


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = MENTIONS + NOTICES,
    least_coverage: float = 0.5,
    slack: int = 4,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licences``, an array of all matches in the full text, sorted by position and then label.

    Each match has ``word`` (the template's estimated 0-based start), ``label``, ``score`` and ``is_mention``. A mention
    is a verbatim match of a template without key phrases. Other templates may be misaligned by up to ``slack`` words
    and are scored by the fraction of their distinct words present, which must be at least ``least_coverage``.
    Punctuation and ASCII case are ignored. A null or empty text yields zero words and an empty array.
    """
    anchors = _select_anchors(docs, templates, text)
    postings = defaultdict(list)
    for template_id, template_anchors in enumerate(anchors):
        for word, offset in template_anchors:
            postings[word].append(
                f"named_struct('template', {template_id}, 'offset', {offset})"
            )
    index = ", ".join(
        f"{string(word)}, array({', '.join(entries)})"
        for word, entries in postings.items()
    )
    template_structs = ", ".join(
        _build_template_struct(template, len(template_anchors), slack)
        for template, template_anchors in zip(templates, anchors)
    )

    is_anchor = f"word IN ({', '.join(map(string, postings))})"
    anchor_positions = f"filter(transform(words, (word, at) -> IF({is_anchor}, at, -1)), at -> at >= 0)"
    vote = "named_struct('template', posting.template, 'start', at - posting.offset)"
    anchors_agree = let(
        "last.template = vote.template AND last.start - vote.start <= templates[vote.template].slack",
        last="get(votes, at + templates[vote.template].n_anchors - 1)",
    )
    result_expr = let(
        "named_struct('n_words', bigint(size(words)), 'licences', sort_array(filter(matches, one -> one IS NOT NULL)))",
        templates=f"array({template_structs})",
        words=_words(text),
        votes=f"sort_array(flatten(transform({anchor_positions}, at -> transform(map({index})[words[at]], posting -> {vote}))))",
        matches=f"transform(filter(votes, (vote, at) -> {anchors_agree}), vote -> {_verify_match(least_coverage)})",
    )
    return with_struct_fields(docs, F.expr(result_expr))


def _verify_match(least_coverage: float) -> Sql:
    """Build SQL that verifies the candidate ``vote`` and returns the match struct, or null if verification fails."""
    has_phrases = "forall(template.phrases, phrase -> contains(passage, phrase))"
    return let(
        f"""IF({has_phrases} AND coverage >= {double(least_coverage)}, named_struct(
            'word', bigint(greatest(vote.start, 0)),
            'label', template.label,
            'score', IF(template.is_mention, {double(_MENTION_SCORE)}, coverage),
            'is_mention', template.is_mention), NULL)""",
        template="templates[vote.template]",
        around="sequence(vote.start - template.slack, vote.start + template.length + template.slack - 1)",
        nearby="transform(around, at -> get(words, at))",
        passage="concat(' ', array_join(nearby, ' '), ' ')",
        coverage="size(array_intersect(template.words, nearby)) / size(template.words)",
    )


def _build_template_struct(
    template: LicenceTemplate, n_anchors: int, slack: int
) -> Sql:
    words = _tokenize(template.wording)
    return f"""named_struct(
        'label', {string(template.label)},
        'length', {len(words)},
        'words', {_string_array(sorted(set(words)))},
        'phrases', {_string_array(f" {' '.join(phrase)} " for phrase in _get_key_phrases(template))},
        'n_anchors', {n_anchors},
        'slack', {slack if template.key_phrases else 0},
        'is_mention', {not template.key_phrases})"""


def _select_anchors(
    docs: DataFrame, templates: Sequence[LicenceTemplate], text: str
) -> list[list[tuple[str, int]]]:
    """Return each template's required words with the lowest document frequency, as (word, offset) pairs."""
    required_words = [_get_required_words(template) for template in templates]
    vocabulary = _string_array(
        sorted({word for words in required_words for word, _ in words})
    )
    doc_words = docs.selectExpr(
        f"explode(array_intersect({_words(text)}, {vocabulary})) AS word"
    )
    doc_freq = dict(doc_words.groupBy("word").count().collect())
    sorted_by_freq = (
        sorted(words, key=lambda entry: (doc_freq.get(entry[0], 0), entry))
        for words in required_words
    )
    return [words[:_ANCHORS_PER_TEMPLATE] for words in sorted_by_freq]


def _get_required_words(template: LicenceTemplate) -> set[tuple[str, int]]:
    words = _tokenize(template.wording)
    required_words = set()
    for phrase in _get_key_phrases(template):
        starts = [
            offset
            for offset in range(len(words))
            if phrase and words[offset : offset + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(
                f"the wording of {template.label} lacks its key phrase {' '.join(phrase)!r}"
            )
        required_words.update(
            (word, offset) for offset, word in enumerate(phrase, starts[0])
        )
    return required_words


def _get_key_phrases(template: LicenceTemplate) -> list[list[str]]:
    return [_tokenize(phrase) for phrase in template.key_phrases or [template.wording]]


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(_ASCII, _FOLDED)).split(" ")
        if word
    ]


def _words(text: str) -> Sql:
    normalized = f"translate({text_or_empty(text)}, string(X'{_ASCII.encode().hex()}'), '{_FOLDED}')"
    return f"array_remove(split({normalized}, ' '), '')"


def _string_array(values: Iterable[str]) -> Sql:
    return f"array({', '.join(map(string, values))})"
