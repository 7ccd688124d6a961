"""PII entity types: the patterns that find candidates and the labeling functions that score them.

All patterns are possessive or anchored, so they take linear time and constant stack on any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Test = Callable[[Column], Column]


def _regex_matcher(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


def _always_false(value: Column) -> Column:
    return F.lit(False)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(term > 9, term - 9).otherwise(term)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.length(_digits(value)).between(12, 19) & (total % 10 == 0)


@dataclass(frozen=True)
class EntityKind:
    """Detection rules for one PII entity type. Every match of ``pattern`` is a candidate.

    ``well_formed`` is the format labeling function: it returns true, false, or null to abstain.
    ``known`` and ``harmless`` are gazetteer lookups, and ``cues`` are context keywords for the
    type. If ``certain`` is set, a well-formed value is PII regardless of the other labels.
    """

    name: str
    pattern: str
    well_formed: Test
    cues: str
    known: Test = _always_false
    harmless: Test = _always_false
    certain: bool = False


# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|"
    "Emily|Emma|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan|Julia|"
    "Klaus|Laura|Linda|Luis|Manuel|Maria|María|Marie|Mary|Michael|Michel|Monika|Nathalie|Nicolas|"
    "Patricia|Paul|Peter|Philippe|Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|"
    "Ursula|William|Wolfgang"
)
# Words indicating that a capitalised phrase names a location, an organisation or a document.
_NON_PERSON_WORDS = (
    "Avenue|Bank|City|College|Company|County|Foundation|Hotel|Inc|Institute|Island|Lake|License|"
    "Ltd|Museum|New|Park|River|Road|School|States|Street|University"
)
# Major email providers, and the access key prefixes used by public services.
_MAIL_PROVIDERS = (
    r"(?i)(?:@|at\W+)(?:aol|gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\b"
)
_KEY_PREFIXES = "AKIA|ASIA|AIza|ghp_|gho_|github_pat_|glpat-|sk_live_|xox[bp]-"

_MAIL_CUES = "e-?mail|mail|contact|write|reach|correo|courriel"
_PHONE_CUES = "phone|telephone|tel|call|mobile|cell|fax|telefon|teléfono|téléphone"

KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed=lambda value: F.lit(True),
        cues=_MAIL_CUES,
        known=_regex_matcher(_MAIL_PROVIDERS),
        harmless=_regex_matcher(
            "(?i)^(?:no-?reply|info|support|sales|webmaster|postmaster)@"
        ),
        certain=True,
    ),
    EntityKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        well_formed=_is_ipv4_address,
        cues="ip|address|host|server|client|login",
        harmless=_regex_matcher(r"^(?:0|127|255)\."),
        certain=True,
    ),
    EntityKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        well_formed=_is_card_number,
        cues="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        known=lambda v: _digits(v).rlike(
            "^(?:(?:4[0-9]|5[1-5]|6[05])[0-9]{14}|3[47][0-9]{13})$"
        ),
        harmless=lambda v: F.size(F.array_distinct(F.split(_digits(v), ""))) <= 2,
        certain=True,
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=lambda value: F.length(_digits(value)).between(9, 15),
        cues=_PHONE_CUES,
        known=_regex_matcher(r"^\+(?:1|33|34|39|41|43|44|49|52|55|61|81|86|91)[ (.-]"),
        certain=True,
    ),
    EntityKind(
        "local_phone",
        r"[(0-9](?<![\w+.-].)(?:(?<=\()[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        well_formed=lambda value: F.when(
            value.rlike(r"^\(?[2-9][0-9]{2}[).-] ?[2-9]"), True
        ),
        cues=_PHONE_CUES,
        harmless=_regex_matcher(r"^\(?8(?:00|33|44|55|66|77|88)"),
    ),
    EntityKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        well_formed=_regex_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="ssn|social security|taxpayer",
        harmless=_regex_matcher("^123-45-6789$"),
    ),
    EntityKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        well_formed=_regex_matcher(r"\W[A-Za-z]{2,12}$"),
        cues=_MAIL_CUES,
        known=_regex_matcher(_MAIL_PROVIDERS),
    ),
    EntityKind(
        "secret",
        rf"(?<![\w-])(?=[\w-]{{12}})(?=[A-Za-z_-]*+[0-9]|{_KEY_PREFIXES})[0-9_-]*+[A-Za-z][\w-]*+",
        well_formed=lambda value: F.when(value.rlike("^A[KS]IA[0-9A-Z]{16}$"), True),
        cues="password|passwd|pwd|secret|token|key|bearer|passwort|contraseña|mot de passe",
        known=_regex_matcher(f"^(?:{_KEY_PREFIXES})"),
        harmless=_regex_matcher("(?i)example|changeme|xxxx"),
    ),
    EntityKind(
        "person",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Mrs|Mr|Ms|Dr|Herr|Frau)(?: \p{Lu}\p{Ll}++)++",
        well_formed=lambda value: F.when(F.regexp_count(value, F.lit(" ")) > 3, False),
        cues="mr|mrs|ms|dr|dear|name|patient|signed|herr|frau|madame|monsieur|señora|señor",
        known=_regex_matcher(f"(?:^| )(?:{_GIVEN_NAMES}) "),
        harmless=_regex_matcher(f"(?:^| )(?:{_NON_PERSON_WORDS})(?: |$)"),
    ),
)

# Context keywords indicating that a number or name is not PII.
OTHER_CUES = (
    "version|release|build|commit|checksum|isbn|order|invoice|part|model|serial|section"
)
