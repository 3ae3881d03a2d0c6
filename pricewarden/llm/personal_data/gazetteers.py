"""Short lists of well-known words and prefixes. Each supplies one of several labeling votes."""

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    alice amanda ana andrea andreas andrew ann anna anne anthony antonio barbara bob brian carlos
    carmen catherine charles christine christopher claire daniel david elena elizabeth emily emma
    francisco françois george hans helen isabel jacques james jane javier jean jennifer jessica john
    josé joseph juan julia jürgen karen kevin klaus laura linda lisa lucía luis manuel margaret
    maria maría marie mark mary matthew michael michel miguel monika nancy nicolas olivia pablo
    patricia paul peter philippe pierre richard robert sabine sandra sarah sophie stefan steven
    susan thomas ursula william wolfgang
""".split()

# Words indicating that a capitalized phrase names a non-person entity, such as an organization or place.
NON_PERSON_WORDS = """
    agency airport association avenue bank city college commons company corporation council county
    department foundation fund group hospital hotel inc institute island kingdom lake library
    licence license ltd museum park press public republic river road school software states street
    university
""".split()

# Street name suffixes.
STREET_TYPES = """
    alley ave avenue blvd boulevard circle close court crescent drive highway lane place plaza rd
    road square st street terrace way
""".split()

# Major email providers and top-level domains.
EMAIL_DOMAIN_WORDS = (
    "com de edu es fr gmail gmx hotmail icloud net org outlook proton uk yahoo".split()
)

# European countries that issue IBANs.
IBAN_COUNTRIES = """
    AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MC MT NL NO PL PT RO SE SI
    SK
""".split()

# Card number (IIN) prefixes of the major card networks.
CARD_PREFIXES = "22 23 24 25 26 27 34 35 36 37 4 51 52 53 54 55 6011 62 65".split()

# API key prefixes of widely used services.
API_KEY_PREFIXES = (
    "AIza AKIA ghp_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-".split()
)

# Toll-free prefixes, which belong to businesses rather than individuals.
TOLL_FREE_PREFIXES = "0800 800 833 844 855 866 877 888".split()

# Words that mark the following number or code as a non-personal identifier.
NON_PII_CUES = """
    build checksum commit digest doi hash invoice isbn md5 order revision serial sha1 sha256 sku
    timestamp tracking uuid version
""".split()

# Words that mark the preceding number as a quantity.
UNITS = (
    "bytes dollars eur euros kg km metres miles percent seconds times usd years".split()
)

# Cue words that precede a person's name, and verbs that follow one.
PERSON_CUES = "ask colleague friend meet met name patient signed thank thanks".split()
PERSON_VERBS = """
    asked died dijo dit explained habite lives married replied said sagte says schrieb told vive
    wohnt works wrote
""".split()

# Words that are capitalized in titles and at the start of a sentence, but are not part of a name.
FUNCTION_WORDS = """
    And As At But By Das Der Die For From In Is Of On Or That The This To With
""".split()
