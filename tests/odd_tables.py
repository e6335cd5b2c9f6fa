"""A small synthetic warehouse dataset with a high rate of edge cases and data quality issues.

Values are drawn from small pools, so numbers, serials and timestamps collide and fall exactly on boundaries.
"""

import json
import random
from datetime import datetime, timedelta

from kitwright.schemas import STOCK_ATTRIBUTES
from tests.support import CONFIG, make_content, make_kit, make_pack

KIT_NUMBERS = [
    "K-1",
    "K-1",
    "K-2",
    "K-3",
    "K-4",
    "K-5",
    "k-2",
    "K-2 ",
    "KÖ-6",
    "ZPB-7",
    "zpb-8",
    "",
    "L" * 129,
    None,
]
KIT_PRODUCTS = range(1, len(KIT_NUMBERS) + 1)
COMPONENTS = range(20, 40)
UNKNOWN_ID = 9999
NON_NULL_COLUMNS = {
    "id",
    "change_id",
    "changed_at",
    "op",
    "stock_id",
    "read_id",
    "read_at",
}
TICK = timedelta(microseconds=1)

BINS = [
    (1, "New Kit Assembly", "0", "0", 370),
    (2, "New Kit Assembly", "0", "0", 371),
    (3, "new kit assembly", "0", "0", 370),
    (4, "Fitter's Row A", "1", None, 370),
    (5, "Rack", "1", "1", 370),
    (6, "Rack", "1", "1", 370),
    (7, None, None, None, 370),
    (8, "Rack", "2", "", 371),
    (9, "Rack", "3", "1", None),
    (10, "Z" * 125, "1", "1", 370),
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    bom_lines = _generate_bom_lines(rng)
    kits = _kits(rng)
    contents = _contents(rng, kits, bom_lines)
    stock = _inject_nulls(rng, kits + contents + _generate_packs(rng))
    tags = _generate_tags(rng, contents)
    changes = _generate_changes(rng, stock)
    return {
        "stock": stock,
        "product": _products(rng),
        "product_component": _inject_duplicates(rng, _inject_nulls(rng, bom_lines)),
        "product_serial": [
            (id, rng.choice([*range(1, 13), 2**40, None])) for id in range(1, 41)
        ],
        "product_lot": [
            (id, rng.choice(["A", "a", "B ", "", None])) for id in range(1, 7)
        ],
        "storage_bin": BINS,
        "rfid_tag": _inject_duplicates(rng, _inject_nulls(rng, tags)),
        "stock_transfer": _inject_nulls(rng, _generate_transfers(rng, kits)),
        "manifest_file": _generate_manifests(rng),
        "watch_registry": _registry(rng),
        "stock_change": _inject_duplicates(rng, _inject_nulls(rng, changes)),
        "tag_read": _inject_duplicates(
            rng, _inject_nulls(rng, _generate_reads(rng, tags, changes))
        ),
    }


def _inject_nulls(rng, rows):
    return [
        {
            name: value if name in NON_NULL_COLUMNS or rng.random() > 0.02 else None
            for name, value in row.items()
        }
        for row in rows
    ]


def _inject_duplicates(rng, rows):
    with_duplicates = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _random_event_time(rng):
    day_offset = timedelta(days=rng.choice([-1, 0, 0, 0, 0, 1, 3, 7]))
    return (
        CONFIG.as_of
        + day_offset
        + timedelta(minutes=5 * rng.randrange(14))
        + rng.choice([0, 0, 0, 1, -1]) * TICK
    )


def _products(rng):
    kits = [
        (id, number, f"E{id // 2}", "a 'kit'\nof parts")
        for id, number in zip(KIT_PRODUCTS, KIT_NUMBERS)
    ]
    components = [
        (
            id,
            rng.choice([f"C-{id}"] * 9 + ["E3", None]),
            rng.choice([f"E{id}"] * 9 + ["E20", None]),
            "",
        )
        for id in COMPONENTS[:-1]
    ]
    return kits + components


def _generate_bom_lines(rng):
    def make_line(product, component):
        quantity = rng.choice([1] * 12 + [2, 3, 0, -1])
        return {
            "product_id": product,
            "component_product_id": component,
            "quantity": quantity,
        }

    kit_lines = [
        make_line(product, component)
        for product in [*KIT_PRODUCTS[:5], *KIT_PRODUCTS[6:], UNKNOWN_ID]
        for component in [20, *rng.choices(COMPONENTS, k=rng.randint(1, 4))]
    ]
    nested_lines = [
        make_line(product, product + step)
        for product in range(28, 44)
        for step in rng.sample([1, 2, 5], 2)
    ]
    cyclic_lines = [
        make_line(rng.randrange(50, 70), rng.randrange(45, 70)) for _ in range(32)
    ]
    similar_lines = [
        make_line(product, component)
        for product in range(80, 100)
        for component in rng.sample(range(20, 26), 5)
    ]
    return kit_lines + nested_lines + cyclic_lines + similar_lines


def _kits(rng):
    return [
        make_kit(
            id,
            product_id=rng.choice([*KIT_PRODUCTS, 3, 3, 4, 4, 5, UNKNOWN_ID, None]),
            serial_id=rng.randint(1, 42),
            stock_type=rng.choice([3, 3, 3, 4, 4, 5]),
            location_type=rng.choice([1] * 9 + [2]),
            location_id=rng.choice([370, 370, 370, 371]),
            hold_reason=rng.choice([None] * 8 + [*range(-1, 10)]),
            hold_note=rng.choice([None, "", "see\r\nnote"]),
            **rng.choice(
                [
                    {
                        "container_type": 1,
                        "container_id": rng.choice([1, 1, 1, *range(1, 12)]),
                    }
                ]
                * 4
                + [
                    {
                        "container_type": rng.choice([2, 2, 3]),
                        "container_id": id + rng.randint(-2, 2),
                    }
                ]
            ),
        )
        for id in range(1, 201)
    ]


def _contents(rng, kits, bom_lines):
    rows = []
    for kit in kits:
        fill_rate = rng.choice([0, 0.5, 0.8, 1, 1])
        required = [
            (b["component_product_id"], b["quantity"])
            for b in bom_lines
            if b["product_id"] == kit["product_id"]
        ]
        extra = [
            (rng.choice(COMPONENTS), rng.randint(-1, 3))
            for _ in range(rng.choice([0, 0, 0, 1, 4]))
        ]
        for component, quantity in required + extra:
            if rng.random() < fill_rate:
                site = kit["location_id"] if rng.random() < 0.95 else 370
                lot = rng.randint(1, 7)
                rows.append(
                    make_content(
                        1000 + len(rows),
                        kit["id"],
                        component,
                        quantity,
                        lot_id=lot,
                        location_id=site,
                    )
                )
    return rows


def _generate_packs(rng):
    return [
        make_pack(
            id,
            rng.randint(1, 11),
            rng.choice([20, 20, *COMPONENTS]),
            rng.choice([0, 1, 1, 2, 3, 4, 5, 9]),
            stock_type=rng.choice([1, 2]),
            location_type=rng.choice([1, 1, 2]),
            location_id=rng.choice([370, 371]),
            lot_id=rng.randint(1, 7),
            hold_reason=rng.choice([None] * 30 + [2]),
        )
        for id in range(5000, 5110)
    ]


def _generate_tags(rng, contents):
    return [
        {
            "tag_number": rng.choice(
                [f"T{row['id']}-{piece}"] * 20 + [f"S{rng.randrange(12)}"]
            ),
            "product_lot_id": row["lot_id"],
            "last_known_container_type": rng.choice([2] * 30 + [1]),
            "last_known_container_id": row["container_id"],
        }
        for row in contents
        for piece in range(rng.choice([1] * 12 + [0, 2]))
    ]


def _generate_transfers(rng, kits):
    def random_created_date():
        boundary = (
            CONFIG.as_of
            - timedelta(days=rng.choice([0, 14, 14, 30, 90]))
            + rng.randint(-1, 1) * TICK
        )
        return rng.choice([boundary, _random_event_time(rng)])

    return [
        {
            "id": id,
            "to_kit_product_id": rng.choice([target["product_id"]] * 9 + [2]),
            "to_kit_serial_id": target["serial_id"],
            "transfer_type": rng.choice([1, 1, 1, 13, 2]),
            "location_id": rng.choice([370, 370, 371]),
            "created_date": random_created_date(),
            "status": rng.choice([0, 1, 1, 2, 3]),
        }
        for id, target in enumerate(
            rng.choices(kits[:4], k=120) + rng.choices(kits, k=50)
        )
    ]


def _generate_change_header(rng, change_id, op, stock_id):
    return {
        "change_id": change_id,
        "changed_at": _random_event_time(rng),
        "op": op,
        "stock_id": stock_id,
    }


def _generate_changes(rng, stock):
    rows = []
    for change_id, before in enumerate(
        rng.choices(stock[:3], k=60) + rng.choices(stock, k=200)
    ):
        after = {name: before.get(name) for name in STOCK_ATTRIBUTES}
        changed_column = rng.choice(list(STOCK_ATTRIBUTES))
        after[changed_column] = rng.choice(stock).get(changed_column)
        op = rng.choice("IIUUUDd")
        stock_id = before["id"] + rng.choice([0, 0, 0, 0, 10_000])
        columns = {} if op == "D" and rng.random() < 0.7 else after
        rows.append(columns | _generate_change_header(rng, change_id, op, stock_id))
    for change_id in range(1000, 1040):
        inserted = make_content(
            None, rng.randint(1, 4), rng.choice(COMPONENTS), lot_id=rng.randint(1, 2)
        )
        rows.append(
            inserted | _generate_change_header(rng, change_id, "I", 20 * change_id)
        )
    return rows


def _generate_reads(rng, tags, changes):
    inserts = [row for row in changes if row["op"] == "I"]
    return [
        {
            "read_id": read_id,
            "read_at": _random_event_time(rng),
            "tag_number": rng.choice(
                ["", "busy", "busy", rng.choice(tags[:60])["tag_number"]]
            ),
            "product_lot_id": insert["lot_id"],
            "container_type": rng.choice([2, 2, 2, 2, 1]),
            "container_id": rng.choice([insert["container_id"], 1]),
        }
        for read_id, insert in enumerate(rng.choices(inserts, k=300))
    ]


def _generate_manifests(rng):
    def make_line():
        tokens = ["1", "02", "9", "10", "11", "12"] * 8 + ["", str(2**63)]
        serials = ",".join(rng.choices(tokens, k=rng.randint(1, 3)))
        separator = rng.choice(["   "] * 20 + ["\t  ", "  "])
        return f"{rng.choice(KIT_NUMBERS[:-1] + ['K-9'])}{separator}serials {serials}"

    def make_body():
        newline = rng.choice(["\n", "\r\n", "\r"])
        return (
            newline.join(make_line() for _ in range(rng.randint(0, 5)))
            + rng.choice([0, 0, 1, 1, 1, 2]) * newline
        )

    return [
        (f"m{number}.txt", datetime(2024, 1, rng.randint(1, 9)), make_body())
        for number in range(40)
    ]


def _registry(rng):
    def make_document():
        numbers = rng.sample(sorted(set(KIT_NUMBERS[:-1]) - {"K-4"}), 4)
        data = {
            number: rng.choices([*range(1, 11), 2**40], k=rng.randint(0, 3))
            for number in numbers
        }
        serials = sorted(
            {serial for kit_serials in data.values() for serial in kit_serials}
        )
        index_lists = {
            "kits": sorted(data)[rng.randint(0, 1) :],
            "serials": serials[rng.randint(0, 1) :],
        }
        text = json.dumps({"data": data, **index_lists}, indent=2)
        return rng.choice([text] * 5 + [text[:-5], text + "x"])

    edge_cases = [
        '{"data": {"K-4": [], "K-0": [1], "K-0": [2]}}',
        '{"data": {"K-5": [1.0]}}',
        '{"data": {}}',
        "[]",
        "",
    ]
    return [
        (f"w{number}.json", body)
        for number, body in enumerate([make_document() for _ in range(16)] + edge_cases)
    ]
