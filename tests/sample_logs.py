"""Generate a log file and its label sidecar for CLI tests. All traffic is synthetic."""

import random
from pathlib import Path

from tests.support import payload

# Maps each event template (label, level, message, minimum response size) to its sampling weight.
_EVENT_TEMPLATE_WEIGHTS = {
    (0, "INFO", "the catalogue was served", 2_000): 60,
    (0, "INFO", "Login attempt ended in status 200", 100): 25,
    (0, "WARN", "Login attempt ended in status 401", 100): 5,
    (
        1,
        "ERROR",
        "items?id=7 UNION SELECT name, secret FROM accounts made the database raise an error",
        20_000,
    ): 5,
    (1, "INFO", "a very large archive is being sent", 2_000_000): 5,
}


def write_sample_logs(folder: Path, num_lines: int) -> None:
    """Write logs at 100 events per second; about 10% are attacks, each from a unique client address."""
    rng, logs, labels = random.Random(0), [], []
    for i, (label, level, message, min_size) in enumerate(
        rng.choices(
            list(_EVENT_TEMPLATE_WEIGHTS), _EVENT_TEMPLATE_WEIGHTS.values(), k=num_lines
        )
    ):
        client = f"outside-{i}" if label else f"office-{rng.randrange(250)}"
        logs.append(
            payload(
                i / 100,
                client,
                rng.randint(min_size, 4 * min_size),
                level=level,
                message=message,
            )
        )
        labels.append(str(label))
    folder.mkdir()
    (folder / "sample.json").write_text("\n".join(logs))
    (folder / "sample_labels.txt").write_text("\n".join(labels))
