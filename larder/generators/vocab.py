"""Vocabularies for generated rows.

Domains that downstream jobs rely on (vehicle types, cuisines, categories,
payment methods, card types, ...) are listed as they are.  Free-text fields
(names, cities, companies) come from small invented word lists combined per
row, so they are varied without a large lookup table.
"""

# Fixed domains.
VEHICLE_TYPES = ["Motorcycle", "Car", "Bicycle", "Scooter", "E-Bike", "Walk"]
CUISINES = ["Italian", "Chinese", "Japanese", "Mexican", "Indian", "American", "French"]
MENU_SUFFIXES = ["Salad", "Pizza", "Pasta", "Burger", "Soup", "Dessert"]
MENU_CATEGORIES = ["Appetizer", "Main Course", "Dessert", "Beverage"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Apple Pay", "Google Pay", "Cash"]
PAYMENT_STATUSES = ["Completed", "Pending", "Failed", "Refunded"]
CARD_TYPES = ["visa", "mastercard", "american_express", "discover", "maestro", "diners_club",
              "jcb", "switch", "laser", "dankort"]
CONTRACT_TYPES = ["Own", "Platform", "Hybrid"]
MERCHANT_GROUPS = ["McClain", "Local Eats", "Fine Restaurants Group", "Global Foods"]
WEEK_AVAILABILITY = ["Monday to Friday", "Monday to Saturday", "Monday to Sunday"]
GENDERS = ["Male", "Female"]
KEY_SKILLS = ["Self-motivated", "Teamwork", "Leadership", "Problem-solving"]
PLANS = ["Free", "Basic", "Business", "Premium"]
SUBSCRIPTION_STATUSES = ["Active", "Blocked", "Cancelled"]
SUBSCRIPTION_PAYMENTS = ["Credit Card", "Money transfer", "PayPal"]
TERMS = ["Monthly", "Annual"]
CURRENCIES = ["BRL", "USD", "EUR", "ARS", "CLP", "MXN", "GBP", "JPY", "CAD", "UYU"]
TIME_ZONES = ["America/Sao_Paulo", "America/Manaus", "America/Recife", "America/Argentina/Buenos_Aires",
              "America/Santiago", "America/Mexico_City", "America/New_York", "Europe/Lisbon",
              "Europe/Madrid", "Europe/Berlin", "Asia/Tokyo", "Africa/Luanda"]

# Invented words combined per row for free text.
FIRST_NAMES = ["Ana", "Bruno", "Carla", "Diego", "Elisa", "Fabio", "Gisele", "Heitor", "Iara", "Joao",
               "Karen", "Lucas", "Marta", "Nuno", "Olivia", "Paulo", "Rita", "Sergio", "Tania", "Vitor"]
LAST_NAMES = ["Almeida", "Barros", "Cardoso", "Dias", "Esteves", "Freitas", "Gomes", "Henriques",
              "Lacerda", "Moreira", "Nogueira", "Pacheco", "Queiroz", "Ramos", "Teixeira", "Vieira"]
PLACE_HEADS = ["Campo", "Vale", "Serra", "Lagoa", "Monte", "Porto", "Vila", "Pedra"]
PLACE_TAILS = ["Alto", "Verde", "Claro", "Novo", "Azul", "Bonito", "Lindo", "Sereno"]
COUNTRIES = ["Brazil", "Portugal", "Argentina", "Chile", "Uruguay", "Mexico", "Spain", "Angola"]
SYLLABLES = ["ka", "lo", "ri", "ve", "xa", "no", "ta", "mi", "zo", "pe", "qua", "dri"]
COMPANY_SUFFIXES = ["Co", "Foods", "Holdings", "Tech", "Logistica", "& Filhos", "Group", "Ltda"]
FOOD_WORDS = ["Crispy", "Golden", "Smoky", "Tangy", "Zesty", "Herbal", "Rustic", "Spicy", "Sweet",
              "Savory", "Creamy", "Roasted", "Garlic", "Lemon", "Ginger", "Honey"]
JOBS = ["Accountant", "Architect", "Chef", "Designer", "Engineer", "Nurse", "Teacher", "Lawyer",
        "Analyst", "Pharmacist", "Pilot", "Writer"]
STREET_KINDS = ["Rua", "Av.", "Travessa", "Alameda"]
STATES = ["SP", "RJ", "MG", "BA", "PR", "RS", "PE", "CE", "AM", "GO"]
