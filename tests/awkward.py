"""A small edge-case dataset. All of it, including the corrupted text, is synthetic test data.

It covers nulls in every nullable column, orphan records, ties, negative and very large ids, a hot product
key on a third of the rows, three orders spanning the product catalog, and duplicate or interleaved files.
"""

import random
from datetime import date, datetime, timedelta

HOT_PRODUCT_ID = 7
CSV_HEADER = "numero_commande,commande_date,revendeur_id,region_id,product_id,quantity,unit_price"

_RESELLER_NAMES = [
    "Société Frères+",
    "",
    "\tPadded\u00a0",
    "ΟΔΟΣ Tech",
    "İz",
    "Cafe\u0301 Net",
    "x" * 300,
]
_PRODUCT_NAMES = [
    *(
        "Câble USB",
        "cable usb",
        "CABLE  USB2",
        "cable usb23",
        "Cable-USB-234",
        "Ca\u0302ble USB",
    ),
    *(
        'Écran 15", noir',
        "back\\slash",
        "two\nlines",
        " padded\u2003",
        "#1",
        "",
        "***",
        "😀",
        "a",
        "b",
    ),
    *("long " * 120, "long " * 120 + "x"),
]
_CSV_FILES = {
    "plain.csv": f"{CSV_HEADER}\n"
    + "A,2025-01-02,1,1,7,5,59.9\n" * 2
    + "B,2025-01-02T00:00:00,2,1,8,1,1\n",
    "windows é+.csv": (
        f"\ufeff{CSV_HEADER}\r\n\r\nA,2025-01-02 00:00:00,1,1,7, 5 ,+0.5\r\n a ,2025-02-30,,NA,x,-5.7,1e3"
    ),
    "reordered.csv": (
        'quantity,"numero_commande",commande_date,quantity,commentaire\n'
        '3,"C,1",2025-03-04,9,"say ""hi""\r\n\r\nbye"\n4\n""\n \n1,D,2025-03-04,2,,surplus,more\n'
    ),
    "numbers.csv": (
        f"{CSV_HEADER}\n"
        "E,2025-01-05,9223372036854775808,1,9223372036854775807,1e30,99999999.995\n"
        'E,2025-01-05,5d,1,7.9,"7,5",-0.005\n'
        "E,0000-01-01,inf,1,.5,5.,NaN\n"
        "F,2025-01-05 24:00:00,1,1,1,1E-2,1.005\n"
    ),
    "semicolons.csv": CSV_HEADER.replace(",", ";") + "\nG;2025-01-02;1;1;7;5;59,9\n",
    "empty.csv": "",
    "mark only.csv": "\ufeff",
    "header only.csv": f"\n\n{CSV_HEADER}\n",
    "archive/old.csv": f"{CSV_HEADER}\nH,2025-01-02,1,1,7,5,1\n",
    "shouting.CSV": f"{CSV_HEADER}\nH,2025-01-02,1,1,7,5,1\n",
    "restored.csv": f"{CSV_HEADER}\nH,2025-01-02,1,1,7,5,1\n",
    "restored again.csv": f"{CSV_HEADER}\nH,2025-01-02,1,1,7,5,1\n",
    "empty again.csv": "",
}


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    product_ids = [-4, 0, 2**40, *range(1, 28)]

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_product_id():
        return (
            HOT_PRODUCT_ID if rng.random() < 1 / 3 else rng.choice([*product_ids, 999])
        )

    def random_reseller_id():
        return 1 if rng.random() < 1 / 3 else rng.randrange(10)

    def random_timestamp(year):
        time_of_day = rng.choice(
            [timedelta(0), timedelta(0), timedelta(hours=2.5, microseconds=7)]
        )
        return (
            datetime(year, 1, 1)
            + timedelta(days=rng.randrange(0, 365, 8))
            + time_of_day
        )

    def random_price():
        return rng.choice(
            ["10.00", "10.00", "10.00", "9.50", "12.25", "0.00", "-3.00", "990.00"]
        )

    def random_line():
        return (
            maybe_null(random_product_id()),
            maybe_null(rng.choice([*range(-1, 12), 900])),
            maybe_null(random_price()),
        )

    order_numbers = [f"N-{n}" for n in range(150)]
    order_numbers += ["n-1", " N-1", "N-1\u00a0", "", "\uffee", "😀", 'a,"b', "9" * 300]
    orders = [
        (
            (
                maybe_null(rng.choice(order_numbers)),
                maybe_null(random_timestamp(2025)),
                maybe_null(random_reseller_id()),
            ),
            [random_line() for _ in range(line_count)],
        )
        for line_count in [rng.randint(1, 6) for _ in range(220)]
    ]
    orders += [
        (
            (f"ALL-{n}", random_timestamp(2025), 1),
            [(p, 1, "10.00") for p in product_ids[n:]],
        )
        for n in range(3)
    ]
    orders += [
        (("COPIES", random_timestamp(2025), 2), [(HOT_PRODUCT_ID, 2, "9.50")] * 150)
    ]
    orders += orders[:12] + [
        (header[:2] + (3,), lines) for header, lines in orders[12:20]
    ]

    feed = []
    for index, (header, lines) in enumerate(orders):
        arrival_time = (header[1] or datetime(2025, 6, 1)) + timedelta(
            days=rng.choice([0, 7, 8])
        )
        feed += [
            (f"file {index}.csv", arrival_time, *header, header[2] and 1, *values)
            for values in lines
        ]
    feed[100:300] = rng.sample(feed[100:300], 200)

    stored_orders = orders[:60] + orders[:3]
    stored_orders += [
        (
            (f"OLD-{n}", random_timestamp(2024), random_reseller_id()),
            [random_line()] * 2,
        )
        for n in range(60)
    ]
    stored_lines = [
        (n, *values)
        for n, (_, lines) in enumerate(stored_orders)
        for values in lines[n % 7 // 5 :]
    ]
    stored_lines += [(maybe_null(5000), *random_line()) for _ in range(20)] + [
        (70, HOT_PRODUCT_ID, 2**33, "1.00")
    ]

    movements = []
    for index in range(700):
        quantity = rng.choice([-9, -3, -1, -1, 0, 2, 13])
        movement_type = rng.choice(
            ["SORTIE" if quantity < 0 else "ENTREE"] * 12 + ["sortie", "ENTREE"]
        )
        reference, order_id = (
            (f"PROD-{index % 9}", None)
            if quantity > 0
            else ("CMD-N", rng.randrange(0, 200, 2))
        )
        movements.append(
            (
                3 * index,
                random_product_id(),
                movement_type,
                quantity,
                random_timestamp(2024),
                maybe_null(reference),
                maybe_null(order_id),
            )
        )

    product_names = _PRODUCT_NAMES + [
        f"Article {rng.getrandbits(40):x}" for _ in product_ids
    ]
    return {
        "src_region": [(1, "Nord"), (2, " Nord "), (3, "Île"), (9, "Nord")],
        "src_revendeur": [
            (n, name, [1, 2, 3, 77][n % 4]) for n, name in enumerate(_RESELLER_NAMES)
        ],
        "src_produit": [
            (p, name, "0.00" if p == 3 else "10.00")
            for p, name in zip(product_ids, product_names)
        ],
        "src_production": [
            (
                n,
                random_product_id(),
                rng.choice([-5, 0, 3, 20, 61]),
                random_timestamp(2025).date(),
            )
            for n in [*range(20, 90), 2**50]
        ],
        "order_feed": [
            (10**10 * (n // 50) + n - 5, *row) for n, row in enumerate(feed)
        ],
        "keyed_feed": [
            (n, f"portal {n // 20}.csv", maybe_null(rng.randrange(110, 150)))
            + (
                maybe_null(random_reseller_id()),
                maybe_null(random_timestamp(2025)),
                *random_line(),
            )
            for n in range(200)
        ],
        "order_files": [
            (5 * n, path, random_timestamp(2025), text)
            for n, (path, text) in enumerate(_CSV_FILES.items())
        ],
        "wh_produits": [
            (p, maybe_null(name), maybe_null(random_price()))
            for p, name in zip([*product_ids[:24], 500], product_names)
        ],
        "wh_productions": [
            (
                n % 30,
                maybe_null(product_ids[n % 30]),
                maybe_null(rng.choice([-2, 8])),
                maybe_null(date(2024, 5, 1 + n % 2)),
            )
            for n in range(100)
        ],
        "wh_commandes": [(n, *header) for n, (header, _) in enumerate(stored_orders)],
        "wh_lignes": [(n, *row) for n, row in enumerate(stored_lines)],
        "wh_mouvements": movements,
        "wh_regions": [(1, "Nord"), (2, None), (4, ""), (5, "x" * 256)],
        "wh_revendeurs": [
            (
                n,
                maybe_null(f" Stored é{n}"),
                [1, 1, 2, 3, None, 77][n % 6],
                [None, "", "a@b", "x" * 300][n % 4],
            )
            for n in (1, 2, 3, 4, 5, 8, 9)
        ],
        "reload_commandes": [(118 + n, *stored_orders[n % 25][0]) for n in range(60)],
        "reload_lignes": [
            (300 + 8 * n + line_index, maybe_null(118 + n), *values)
            for n in range(55)
            for line_index, values in enumerate(
                (stored_orders[n % 25][1] * 2)[n % 3 : 6] + [random_line()]
            )
        ],
    }
