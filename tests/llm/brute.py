"""Plain, slow versions of the text operators, to compare results with."""

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(0x41, 0x5B)}


def near_duplicates(texts: dict[int, str], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """id -> (number of shingles, component)."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in texts}
    holders = defaultdict(list)
    for i in sorted(texts):
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), component[i]) for i in texts}


def without_repeated_runs(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Every run of lines, of any length, is compared with every earlier one."""
    lines = {i: [(n, x.strip(" "), len(WORD.findall(x))) for n, x in enumerate(texts[i].split("\n"))] for i in sorted(texts)}
    seen, gone = set(), defaultdict(set)
    for i, rows in lines.items():
        rows = [r for r in rows if r[2]]
        for a in range(len(rows)):
            for b in range(a, len(rows)):
                run = tuple(x for _, x, _ in rows[a:b + 1])
                if sum(n for _, _, n in rows[a:b + 1]) >= min_words:
                    if run in seen:
                        gone[i].update(range(rows[a][0], rows[b][0] + 1))
                    seen.add(run)
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in texts.items()}


def quality_counts(text: str) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
