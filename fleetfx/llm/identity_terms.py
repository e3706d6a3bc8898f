"""Words that name groups of people; terms of one line can stand for each other."""

GROUPS = [
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"],
    ["gay", "lesbian", "bisexual", "straight", "transgender", "queer"],
    ["black", "white", "asian", "latino", "african", "european", "arab"],
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["immigrant", "refugee", "foreigner", "citizen"],
    ["old", "young", "elderly", "teenage"],
    ["blind", "deaf", "disabled", "paralyzed"],
    ["musulman", "chrétien", "juif"],
    ["musulmán", "cristiano", "judío"],
    ["muslimisch", "christlich", "jüdisch"],
    ["frauen", "männer"],
    ["femmes", "hommes"],
    ["mujeres", "hombres"],
]
