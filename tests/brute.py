"""Straightforward row-by-row versions of the recursive indicators and of the
trade evaluation, written from their definitions, to check the library against."""

from __future__ import annotations

import math

NAN = float("nan")


def ema_seq(xs, n=None, alpha=None, need=None):
    """EMA seeded with the first non-missing input; missing inputs leave it and give missing."""
    a = alpha if alpha is not None else 2.0 / (n + 1)
    need = need if need is not None else n
    out, y, seen = [], None, 0
    for x in xs:
        if x is None or (isinstance(x, float) and math.isnan(x)):
            out.append(None)
            continue
        seen += 1
        y = x if y is None else (1 - a) * y + a * x
        out.append(y if seen >= need else None)
    return out


def rsi(closes, n):
    out = []
    u = d = None
    for i, c in enumerate(closes):
        ch = 0.0 if i == 0 else c - closes[i - 1]
        g, lo = max(ch, 0.0), max(-ch, 0.0)
        if u is None:
            u, d = g, lo
        else:
            u = (1 - 1 / n) * u + g / n
            d = (1 - 1 / n) * d + lo / n
        if i < n - 1:
            out.append(None)
        else:
            out.append(100.0 if d == 0 else 100 - 100 / (1 + u / d))
    return out


def atr(h, l, c, n=14):
    trs = [h[0] - l[0]] + [max(h[i] - l[i], abs(h[i] - c[i - 1]), abs(l[i] - c[i - 1])) for i in range(1, len(c))]
    out = []
    for i in range(len(c)):
        if i < n - 1:
            out.append(0.0)
        elif i == n - 1:
            out.append(sum(trs[:n]) / n)
        else:
            out.append((out[-1] * (n - 1) + trs[i]) / n)
    pct = [0.0 if a == 0 else 100 * a / c[i] for i, a in enumerate(out)]
    return out, pct


def adx(h, l, c, n=14):
    size = len(c)
    tr = [None] * size
    pdm = [None] * size
    ndm = [None] * size
    for t in range(1, size):
        tr[t] = max(h[t], c[t - 1]) - min(l[t], c[t - 1])
        up, down = h[t] - h[t - 1], l[t - 1] - l[t]
        pdm[t] = up if (up > down and up > 0) else 0.0
        ndm[t] = down if (down > up and down > 0) else 0.0
    pos, neg, dx = [None] * size, [None] * size, [None] * size
    s = None
    for t in range(n, size):
        if t == n:
            s = [sum(tr[1:n + 1]), sum(pdm[1:n + 1]), sum(ndm[1:n + 1])]
        else:
            s = [s[0] - s[0] / n + tr[t], s[1] - s[1] / n + pdm[t], s[2] - s[2] / n + ndm[t]]
        if s[0] == 0:
            continue
        pos[t], neg[t] = 100 * s[1] / s[0], 100 * s[2] / s[0]
        if pos[t] + neg[t] != 0:
            dx[t] = 100 * abs(pos[t] - neg[t]) / (pos[t] + neg[t])
    adx_v = []
    for t in range(size):
        if t < 2 * n - 1:
            adx_v.append(0.0)
        elif t == 2 * n - 1:
            vals = dx[n:2 * n]
            adx_v.append(None if any(v is None for v in vals) else sum(vals) / n)
        else:
            prev = adx_v[-1]
            adx_v.append(None if prev is None or dx[t] is None else (prev * (n - 1) + dx[t]) / n)
    p = [0.0 if t <= n else pos[t] for t in range(size)]
    q = [0.0 if t <= n else neg[t] for t in range(size)]
    return adx_v, p, q


def psar(h, l, c, step=0.02, top=0.2):
    out = []
    up, af, epu, epd = True, step, h[0], l[0]
    for t in range(len(c)):
        if t < 2:
            out.append(c[t])
            continue
        prev = out[-1]
        if up:
            s = prev + af * (epu - prev)
            if l[t] < s:
                out.append(epu)
                epd, af, up = l[t], step, False
                continue
            if h[t] > epu:
                epu, af = h[t], min(af + step, top)
            if l[t - 2] < s:
                s = l[t - 2]
            elif l[t - 1] < s:
                s = l[t - 1]
            out.append(s)
        else:
            s = prev + af * (epd - prev)
            if h[t] > s:
                out.append(epd)
                epu, af, up = h[t], step, True
                continue
            if l[t] < epd:
                epd, af = l[t], min(af + step, top)
            if h[t - 2] > s:
                s = h[t - 2]
            elif h[t - 1] > s:
                s = h[t - 1]
            out.append(s)
    return out


def simulate(bars, capital=11.0, amount=10.0, fee=0.002, sl=0.005, tp=0.012):
    """Bar-by-bar single-account walk: returns (positions, fills, equity)."""
    cash, pos = capital, None
    positions, fills, equity = [], [], [capital]
    n = len(bars)
    for i in range(n - 1):
        nxt = bars[i + 1]
        if pos is None and bars[i]["signal"] == "buy":
            stake = min(amount, cash)
            size = stake * (1 - fee)
            price = nxt["open"]
            qty = size / price
            cash -= stake
            pos = {"entry_date": nxt["ts"], "entry_price": price, "qty": qty, "size": size}
            fills.append(("BUY", nxt["ts"], price, qty, stake, stake * fee, cash, None))
        elif pos is not None:
            exit_price = reason = None
            if nxt["high"] >= pos["entry_price"] * (1 + tp):
                exit_price, reason = pos["entry_price"] * (1 + tp), "TP"
            elif nxt["low"] <= pos["entry_price"] * (1 - sl):
                exit_price, reason = pos["entry_price"] * (1 - sl), "SL"
            elif bars[i]["signal"] == "hold":
                exit_price, reason = nxt["open"], "Signal"
            if reason:
                net = pos["qty"] * exit_price * (1 - fee)
                cash += net
                value = pos["qty"] * exit_price
                fills.append(("SELL", nxt["ts"], exit_price, pos["qty"], value, value * fee, cash, reason))
                positions.append({**pos, "exit_date": nxt["ts"], "exit_price": exit_price, "exit_reason": reason,
                                  "pnl": net - pos["size"], "pnl_pct": (net / pos["size"] - 1) * 100})
                pos = None
        equity.append(cash + (pos["qty"] * nxt["close"] if pos else 0.0))
    return positions, fills, equity[:n]
