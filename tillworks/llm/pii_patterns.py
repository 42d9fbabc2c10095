"""Regular expressions for detecting personal data (PII) with built-in Spark functions."""

from typing import NamedTuple

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
EMAIL = "email"
IPV4 = "ipv4"
IPV6 = "ipv6"
IBAN = "iban"
CARD = "card"
NATIONAL_ID = "national_id"
PHONE = "phone"
SECRET = "secret"

# Common given names by script and gender, used both for name detection and as surrogates.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amélie Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily
        Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa
        Lucía Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia
        Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Diego François Hans Jacques James
        Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed
        Nicolas Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William
        Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Honorifics. The abbreviated ones may end in a full stop.
_ABBREVIATED_TITLES = "Dr Mlle Mme Mr Mrs Ms Prof Sr Sra Srta".split()
_FULL_TITLES = "Frau Herr Madame Miss Monsieur Señor Señora".split()
TITLES = _ABBREVIATED_TITLES + _FULL_TITLES

# Gender-specific suffixes of Slavic and Greek family names.
_GENDERED_ENDINGS = """
    cka cki ev eva ov ova ová ska ski ая ев ева ий ин ина ов ова ας άς η ή ης ής ος ός ου ού
""".split()

# Word boundaries. Letters of caseless scripts count as boundaries, as those scripts often omit spaces.
BEFORE = r"(?<![\p{LC}\d_])"
AFTER = r"(?![\p{LC}\d_])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
# Access key prefixes used by well-known services.
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[oprsu]_|sk-|sk_live_|sk_test_|xox[abprs]-)"
# Match a secret of any length to the end of its word, to avoid backtracking.
# Only short lowercase phrases are excluded: an unbounded one would be rescanned from every prefix.
_KEY_BODY = r"(?![a-z-]{1,255}+(?![\w-]))[\w-]{16}[\w\p{LC}-]*+"
_SECRET_LABEL = (
    r"""(?i:api[_-]?key|passwd|password|secret|token)["']? {0,2}[=:] {0,2}["']?"""
)
NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,2}+"


class EntityKind(NamedTuple):
    """A PII entity type. ``kept_start`` and ``kept_end`` match its non-identifying prefix and suffix."""

    name: str
    shape: str
    kept_start: str = ""
    kept_end: str = ""


# In order of precedence. All of these contain a digit or an at sign before their first space.
CONTEXT_FREE_KINDS = (
    EntityKind(
        EMAIL,
        r"[\p{LC}\d_][\p{LC}\d._%+-]{0,63}@(?:[\p{LC}\d-]{1,63}\.){1,8}\p{LC}{2,24}",
        kept_end=r"\.[^.]+",
    ),
    EntityKind(IPV4, rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityKind(
        IPV6,
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityKind(
        IBAN,
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
        kept_start="..",
    ),
    # Check digits are not validated, as a mistyped number is still PII. Lists of years are excluded.
    EntityKind(
        CARD,
        r"(?<!\d\.)(?!(?:(?:19|20)\d\d[ -]){3})"
        r"(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
        kept_start="3[47]|.",
    ),
    EntityKind(NATIONAL_ID, r"\d{3}-\d\d-\d{4}"),
    EntityKind(
        PHONE,
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ -]?\d){6,11}(?!\.\d)",
        kept_start=r"\+(?:[17]|\d\d)",
    ),
)
# These are detected from the surrounding words.
CONTEXT_DEPENDENT_KINDS = (
    EntityKind(GIVEN_NAME, "|".join(ALL_GIVEN_NAMES)),
    EntityKind(
        FAMILY_NAME, NAME_WORD, kept_end=f"(?<=...)(?:{'|'.join(_GENDERED_ENDINGS)})"
    ),
    EntityKind(SECRET, ".+", kept_start=_KEY_PREFIX),
)

_LABELLED_SECRETS = (
    r"""(?<=["'])\p{XDigit}{32,}+(?=["'])""",
    rf"(?<={_SECRET_LABEL})(?=[A-Za-z_/+-]*+\d)[\w/+-]{{8}}[\w\p{{LC}}/+-]*+",
)
# A cheap lookahead rejects ordinary words before the full patterns run. It accepts words with a
# digit or an at sign, and very long ones, as a secret's first digit can occur at any position.
_IDENTIFIER_PREFILTER = r"(?=[^\s\d@]{0,64}+[\w@/+-])"
_IDENTIFIER_ALTERNATIVES = "|".join(
    [*(kind.shape for kind in CONTEXT_FREE_KINDS), *_LABELLED_SECRETS]
)
IDENTIFIER = (
    rf"{_IDENTIFIER_PREFILTER}(?:{_IDENTIFIER_ALTERNATIVES})|{_KEY_PREFIX}{_KEY_BODY}"
)

_TITLE = rf"(?:(?:{'|'.join(_ABBREVIATED_TITLES)})\.?|{'|'.join(_FULL_TITLES)})"
_GIVEN_NAME_ALTERNATIVES = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
# A title with one or two names, or given names and a family name, unless the first word is repeated.
PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,15}}+\.? \p{{Lu}})"
    rf"(?:(?:{_TITLE} ){{1,3}}{NAME_WORD}(?: {NAME_WORD})?"
    rf"|(?<given>{_GIVEN_NAME_ALTERNATIVES}) (?!\k<given>{AFTER})(?:{_GIVEN_NAME_ALTERNATIVES} |\p{{Lu}}\. )?{NAME_WORD})"
)

# Matches text with no PII. Mentions never start in a plain lowercase word, so those are skipped whole.
_LOWERCASE_WORD = r"\p{Ll}{1,40}+[,.]?+\s++"
PII_FREE_TEXT = (
    rf"\A(?:{_LOWERCASE_WORD}|(?!{BEFORE}(?:{IDENTIFIER}|{PERSON}){AFTER})(?s:.))*+\z"
)
