"""What an executed plan has done."""

from __future__ import annotations


def exchanges(df) -> list[tuple[str, dict[str, int]]]:
    """Description and metrics of every shuffle in the plan of ``df``, which has been collected."""
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            todo.append(node.plan())
        else:
            if node.nodeName() == "Exchange":
                metrics = {m: node.metrics().apply(m).value() for m in ("shuffleRecordsWritten", "shuffleBytesWritten")}
                found.append((node.toString().split("\n")[0], metrics))
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return found
