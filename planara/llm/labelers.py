"""The kinds of personal data, and the weak labelers that vote on each candidate span.

A labeler is a SQL expression over the candidate (``found``) and the text ``before`` and ``after`` it. It gives 1 for
personal data, -1 against, and 0 to abstain. Patterns are possessive and start only where a run starts, so that they
take linear time and no stack on very long runs.
"""

from typing import NamedTuple

from planara.functions.literals import Sql, string
from planara.plans.frames import let


class PiiType(NamedTuple):
    """A kind of personal data. Everything but ``valid`` and ``certain`` is a regular expression."""

    name: str
    candidate: str
    # Cheap prefilter pattern that every candidate contains.
    hint: str
    usual_layout: str = ""
    valid: Sql = "NULL"
    listed: str = ""
    harmless: str = ""
    cues: str = ""
    counter_cues: str = ""
    # Whether a valid candidate is reported regardless of the votes.
    certain: bool = False

    def votes(self) -> Sql:
        """Build a SQL array of labeler votes, in the order of :data:`PRIOR_ACCURACY`."""
        conditions = (
            (_matches_pattern("found", self.usual_layout), "false"),
            ("is_valid", "NOT is_valid"),
            (
                _matches_pattern("found", self.listed),
                _matches_pattern("found", self.harmless),
            ),
            (_follows_keyword(self.cues), _follows_keyword(self.counter_cues)),
            (
                "false",
                _matches_pattern("before", r"[\p{L}\p{N}_]\z")
                + " OR "
                + _matches_pattern("after", r"^([\p{L}_]|\.?\p{N})"),
            ),
        )
        return f"array({', '.join(f'CASE WHEN {negative} THEN -1 WHEN {positive} THEN 1 ELSE 0 END' for positive, negative in conditions)})"


def _matches_pattern(value: Sql, pattern: str) -> Sql:
    return f"{value} RLIKE {string(pattern)}" if pattern else "false"


def _follows_keyword(keywords: str) -> Sql:
    """Build a predicate for whether the candidate follows a keyword, allowing filler words such as "number is"."""
    return _matches_pattern(
        "before",
        keywords
        and rf"(?i)(?<!\p{{L}})({keywords})(\W+(address|at|id|is|me|no|number|on|us))*\W*\z",
    )


# Prior accuracy of each labeler, before it is re-estimated from the corpus.
PRIOR_ACCURACY = {
    "layout": 0.85,
    "validity": 0.75,
    "gazetteer": 0.8,
    "cue": 0.9,
    "boundary": 0.9,
}

_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN_TERM = let(
    "IF(at % 2 = 1, digit, digit * 2 % 10 + digit div 5)",
    digit="int(substring(digits, -at, 1))",
)
_IS_VALID_CARD = let(
    f"""CASE WHEN length(digits) BETWEEN 14 AND 19
        THEN aggregate(sequence(1, length(digits)), 0L, (total, at) -> total + {_LUHN_TERM}) % 10 = 0 ELSE false END""",
    digits=_DIGITS,
)

# Keywords indicating that a number identifies an object rather than a person.
_CATALOGUE_WORDS = "article|build|doi|invoice|isbn|issue|item|model|order|part|release|section|serial|sku|version"
_TITLES = "Dear|Dr|Frau|Herr|Madame|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"
# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = (
    "Alice|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Emma|Francisco|François|"
    "Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Jürgen|Karen|Klaus|Laura|"
    "Linda|Lucía|Manuel|Maria|María|Marie|Mary|Matthew|Michael|Michel|Monika|Nathalie|Olivia|Patricia|Paul|Peter|"
    "Philippe|Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)

PII_TYPES = (
    PiiType(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        usual_layout=r"\.[A-Za-z]{2,}$",
        valid="true",
        listed=r"(?i)\.(com|de|edu|es|fr|gov|io|net|org|uk)$",
        harmless="(?i)^(admin|info|no-?reply|support)@",
        cues="contact|e-?mail|mailto|write",
        certain=True,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        valid=r"forall(split(found, r'\.'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
        harmless=r"^(0|127|255)\.",
        cues="client|host|ip|server",
        counter_cues=_CATALOGUE_WORDS,
        certain=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        hint="[0-9]",
        usual_layout=r"^\d{4}([ -]?)(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$",
        valid=_IS_VALID_CARD,
        # Issuer prefixes of the major card networks, restricted to card-length numbers.
        listed=r"^(3[47]|4\d|5[1-5]|6[025])([ -]?\d){13,14}$",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        counter_cues=_CATALOGUE_WORDS,
        certain=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        usual_layout=r"^\+\d{1,3}[ .-](\(\d{1,4}\)|\d{1,4})([ .-]\d{2,4}){2,4}$",
        valid=f"length({_DIGITS}) BETWEEN 10 AND 15",
        harmless=r"^\+0",
        cues="call|fax|mobile|phone|tel",
        certain=True,
    ),
    # The next two types also catch values that the patterns above miss by greedily consuming an adjacent number.
    PiiType(
        "account",
        r"(?<!\d)\d{9,19}(?!\d)",
        hint="[0-9]",
        usual_layout=r"^\d{16}$",
        cues="account|card|iban|konto|passport",
        counter_cues=_CATALOGUE_WORDS,
    ),
    PiiType(
        "local_phone",
        r"(?<!\d)(?:\+1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![.-]?\d)",
        hint="[0-9]",
        usual_layout=r"(\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}$",
        # Toll-free numbers belong to businesses.
        harmless=r"^\(?8(00|33|44|55|66|77|88)",
        cues="call|fax|mobile|phone|tel",
        counter_cues=_CATALOGUE_WORDS,
    ),
    PiiType(
        "national_id",
        r"(?<![0-9-])\d{3}-\d{2}-\d{4}(?!-?\d)",
        hint="[0-9]",
        valid="NOT found RLIKE '^(000|666|9)|-00-|0000$'",
        cues="social security|ssn",
        counter_cues=_CATALOGUE_WORDS,
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
        hint="[0-9]",
        # Access key prefixes used by well-known services.
        listed="^(AIza|AKIA|gh[ops]_|glpat-|sk[_-]|xox[abp]-)",
        cues="apikey|bearer|key|passwd|password|secret|token",
        counter_cues="checksum|commit|digest|hash|md5|sha1|sha256",
    ),
    PiiType(
        "address",
        r"(?<![\w.,-])\d{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        hint="[0-9]",
        listed=r"\p{L} (Avenue|Boulevard|Court|Drive|Lane|Place|Road|Square|Street)\b",
        cues="address|lives|resides",
    ),
    PiiType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{_TITLES})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        hint=r"\p{Lu}",
        listed=f"(^| )({_GIVEN_NAMES}) ",
        harmless=r"^(\S+) \1| (Airport|Avenue|Foundation|License|Street|University)\b",
        cues=f"{_TITLES}|name|regards|sincerely",
    ),
)
