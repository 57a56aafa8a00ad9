"""Per-script reference data for detecting personal names and generating surrogates."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """An alphabet with its common given names.

    Attributes:
        name: The Unicode script name.
        surname_endings: (masculine, feminine) pairs of gendered surname suffixes.
    """

    name: str
    vowels: str
    consonants: str
    female: str
    male: str
    surname_endings: tuple[tuple[str, str], ...] = ()


# Lists only common given names that are not also ordinary words.
SCRIPTS = (
    Script(
        "Latin",
        "aeiou",
        "bcdfghklmnprstvz",
        female="""Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claudia Elena
            Elizabeth Emily Emma Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda
            Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Sabine Sarah
            Sofia Sophie Susan Ursula""",
        male="""Alejandro Alexander Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel
            David Edward François George Hans Henry Jacques James Javier John José Joseph Juan
            Jürgen Kevin Klaus Louis Luis Manuel Matthew Michael Miguel Paul Peter Pierre Richard
            Robert Stefan Thomas William""",
    ),
    Script(
        "Cyrillic",
        "аеиоу",
        "бвгдзклмнпрст",
        female="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей",
        surname_endings=(("ов", "ова"), ("ев", "ева"), ("ин", "ина"), ("ский", "ская")),
    ),
    Script(
        "Greek",
        "αειου",
        "βγδκλμνπρτφχ",
        female="Αικατερίνη Αναστασία Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        male="Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
        surname_endings=(("ος", "ου"), ("άκης", "άκη"), ("ίδης", "ίδου")),
    ),
)

# A capitalized word following one of these honorifics is treated as a name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

NAME_GROUPS = [
    names.split() for script in SCRIPTS for names in (script.female, script.male)
]
GIVEN_NAMES = [name for group in NAME_GROUPS for name in group]
SURNAME_ENDINGS = [pair for script in SCRIPTS for pair in script.surname_endings]
