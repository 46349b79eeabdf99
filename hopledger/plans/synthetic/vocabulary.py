"""Value lists that the synthetic data generators sample from."""

from decimal import Decimal

# Roubles per dollar.
EXCHANGE_RATES = tuple(map(Decimal, ("85", "88.5", "89", "90", "91.2", "93")))

# Synthetic catalogue attributes: countries of origin, styles, colours, containers, and volumes in litres.
COUNTRIES = (
    "Australia",
    "Chile",
    "Estonia",
    "Japan",
    "Kenya",
    "Mexico",
    "Norway",
    "Portugal",
    "Vietnam",
)
STYLES = (
    "Altbier",
    "Barley wine",
    "Bock",
    "Gose",
    "Grisette",
    "Kölsch",
    "Märzen",
    "Rauchbier",
    "Sahti",
    "Saison",
)
COLORS = tuple(f"EBC {shade}" for shade in range(5, 85, 10))
CONTAINERS = ("cask", "crowler", "firkin", "growler", "pouch", "stoneware jug")
VOLUMES = tuple(map(Decimal, ("0.25", "0.44", "0.568", "0.66", "1.5", "2")))

# Components of fictitious names and addresses.
CITIES = (
    "Березовец",
    "Вересково",
    "Заозёрный",
    "Каменецк",
    "Лесогорье",
    "Ольховск",
    "Солодово",
    "Хмелевск",
)
STREETS = (
    "Бондарная",
    "Заводская",
    "Мельничная",
    "Портовая",
    "Садовая",
    "Складская",
    "Торговая",
    "Ячменная",
)
SURNAMES = ("Бочаров", "Житников", "Ковшов", "Пивоваров", "Солодов", "Хмелёв")
NAME_PREFIXES = (
    "Brass",
    "Crooked",
    "Harbour",
    "Hollow",
    "Iron",
    "Meadow",
    "Northern",
    "Quiet",
    "River",
    "Wandering",
)
NAME_SUFFIXES = (
    "Anchor",
    "Badger",
    "Barrel",
    "Bell",
    "Heron",
    "Kettle",
    "Lantern",
    "Mill",
    "Otter",
    "Thistle",
)
