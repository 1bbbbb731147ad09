"""Plain sequential models of the batch procedures, one request at a time."""

from __future__ import annotations


def fulfil(products, orders, items):
    """products: {id: [stock, level]}; orders: {so_id: status}; items: list of
    (so_item_id, so_id, product_id, qty). Returns outcomes, stock, movements, alerts."""
    stock = {k: v[0] for k, v in products.items()}
    pending = sorted(k for k, s in orders.items() if s is not None and s.rstrip(" ").lower() == "pending")
    by_order = {}
    for it in items:
        by_order.setdefault(it[1], []).append(it)
    outcomes, movements, alerts = {}, [], []
    for so in pending:
        notes = ""
        short = False
        for item_id, _, pid, q in sorted(by_order.get(so, []), key=lambda x: x[0]):
            s = stock.get(pid) if pid is not None else None
            if pid is None or pid not in stock or (s is not None and q is not None and s < q):
                short = True
                notes += f"LOW STOCK: product_id={'NULL' if pid is None else pid} "
                continue
            new = None if s is None or q is None else s - q
            stock[pid] = new
            movements.append((len(movements) + 1, pid, q, so))
            level = products[pid][1]
            if None not in (s, new, level) and new <= level and s > level:
                alerts.append((len(alerts) + 1, pid, new, 3 * level))
        outcomes[so] = ("partial", "PARTIAL: " + notes[:200]) if short else (
            "fulfilled", f"SUCCESS: SO #{so} fully fulfilled")
    return outcomes, stock, movements, alerts


def allocate(stock, requests):
    """stock: {key: s}; requests: list of (seq, key, qty) in any order. Accept when
    stock or qty is unknown or stock >= qty."""
    stock = dict(stock)
    out = {}
    for seq, k, q in sorted(requests):
        s = stock[k]
        if s is None or q is None or s >= q:
            stock[k] = None if s is None or q is None else s - q
            out[seq] = (True, s, stock[k])
        else:
            out[seq] = (False, None, None)
    return out, stock
