"""Jobs that call a completion service: research summaries, development plans and batch completions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from modelyard.functions.prompts import quoted_list, render
from modelyard.functions.text import extract_numbered_lines, null_to_empty
from modelyard.operators.completions import (
    CompletionService,
    complete,
    conversation_digest,
    prompt_digest,
)
from modelyard.operators.search import HITS_PER_QUERY
from modelyard.operators.stored_answers import CompletionCache, CallPolicy
from modelyard.runtime import new_scratch_path
from modelyard.sources.releases import new_release
from modelyard.sources.tables import read_requests, read_table

# Templates for a search hit and the summary prompt, and the fallback answer when there are no hits.
HIT_LINE_TEMPLATE = "{title}: {body} ({href})"
SUMMARY_PROMPT = "Here are some results I found for: {text}\n\n{digest}\n\nCan you summarize the most important insights?"
NO_RESULTS_MESSAGE = "No relevant results found."

# File names for a plan's outputs, and the prompts that generate them.
PLAN_FILE = "PLAN.txt"
CODE_FILE = "step_{step_no}.py"
TEST_FILE = "test_step_{step_no}.py"
REPORT_FILE = "SUMMARY.txt"
CODE_PROMPT = (
    "You are a senior Python engineer.\n"
    "Implement step {step_no} as a standalone Python module.\n"
    "Step description:\n{step_text}\n"
    "Include any imports and write clean, test-ready code."
)
TEST_PROMPT = (
    "You have a module `auto_dev_output/step_{step_no}.py`.\n"
    "Write pytest unit tests covering its main functionality.\n"
    "Import the module and test edge cases."
)
REPORT_PROMPT = "Plan:\n{plan}\n\nGenerated modules: {modules}\n\nTest files: {tests}\n\nTest outputs above."

# The system prompt for each kind of output.
SYSTEM_PROMPTS = {
    "research": "You condense web search results into their key findings.",
    "plan": "You are a senior software architect. Break down the user request into numbered implementation steps.",
    "code": "Answer with Python source and nothing else.",
    "test": "Answer with pytest source and nothing else.",
    "summary": "You report briefly on what was planned, built and tested.",
}


def build_search_digests(
    requests: DataFrame, max_hits: int = HITS_PER_QUERY
) -> DataFrame:
    """Return each request's ``n_hits``, ``digest`` and summary ``prompt``. The last two are null without hits."""

    def format_hit(hit: Column) -> Column:
        return render(
            HIT_LINE_TEMPLATE, title=hit["title"], body=hit["body"], href=hit["href"]
        )

    num_hits = least(coalesce(array_size("hits"), lit(0)), lit(max_hits))
    digest = when(
        num_hits > 0,
        array_join(transform(F.slice("hits", 1, max_hits), format_hit), "\n"),
    )
    prompt = when(
        num_hits > 0, render(SUMMARY_PROMPT, text=col("text"), digest=col("digest"))
    )
    with_digest = requests.withColumn("digest", digest)
    return with_digest.select(
        "request_id", num_hits.alias("n_hits"), "digest", prompt.alias("prompt")
    )


def _complete_prompts(
    df: DataFrame, role: Column, service: CompletionService
) -> DataFrame:
    """Add ``completion`` and ``error``. Rows with a null ``prompt`` skip the service call and get nulls for both."""
    has_prompt = col("prompt").isNotNull()
    completed = complete(df.filter(has_prompt), role, col("prompt"), service)
    return completed.unionByName(df.filter(~has_prompt), allowMissingColumns=True)


def run_research_summary(
    requests: DataFrame, output_dir: str, service: CompletionService = prompt_digest
) -> DataFrame:
    """Publish the ``answers`` table: a summary of each search request's top hits, or the service's ``error``."""
    completed = _complete_prompts(
        build_search_digests(requests), lit(SYSTEM_PROMPTS["research"]), service
    )
    answer = when(col("n_hits") == 0, NO_RESULTS_MESSAGE).otherwise(col("completion"))
    with new_release(requests.sparkSession, output_dir) as release:
        return release.write(
            "answers", completed.withColumn("answer", answer).drop("completion")
        )


def two_step_planner(system: str | None, user: str | None) -> str:
    """Return a stub two-step plan for dry runs. Raises on an empty request."""
    return f"Plan {conversation_digest(system, user)}:\n1. Design {user}\n2. Implement {user}"


def run_dev_planning(
    requests: DataFrame, output_dir: str, service: CompletionService = two_step_planner
) -> DataFrame:
    """Generate ``plan_text`` for every request that lacks one, and publish all ``requests``.

    Adds a ``status`` of 'given', 'planned' or 'failed', the service's ``error`` and the plan's ``n_steps``.
    The result can be passed directly to :func:`run_dev_plan`.
    """
    has_plan = col("plan_text").isNotNull()
    completed = complete(
        requests.filter(~has_plan).drop("error"),
        lit(SYSTEM_PROMPTS["plan"]),
        col("text"),
        service,
    )
    status = (
        when(has_plan, "given")
        .when(col("completion").isNotNull(), "planned")
        .otherwise("failed")
    )
    plan = coalesce("plan_text", "completion")
    combined = completed.unionByName(
        requests.filter(has_plan), allowMissingColumns=True
    )
    planned = combined.withColumns(
        {
            "status": status,
            "n_steps": size(extract_numbered_lines(plan)),
            "plan_text": plan,
        }
    )
    with new_release(requests.sparkSession, output_dir) as release:
        return release.write("requests", planned.drop("completion"))


def build_plan_files(requests: DataFrame) -> DataFrame:
    """Return one row per output file of each ``plan_text``. The plan file has ``content``; the rest have a ``prompt``.

    Each numbered step gets a module and a test file, and each plan gets a summary.
    """
    plan = col("plan_text")
    null_string = lit(None).cast("string")

    def build_file_struct(
        name: Column, kind: str, prompt: Column, content: Column = null_string
    ) -> Column:
        fields = {
            "file_name": name,
            "kind": lit(kind),
            "prompt": prompt,
            "content": content,
        }
        return struct(*[value.alias(field) for field, value in fields.items()])

    def render_per_step(template: str) -> Column:
        return transform(
            "steps",
            lambda step, index: render(template, step_no=index + 1, step_text=step),
        )

    modules = render_per_step(CODE_FILE)
    tests = render_per_step(TEST_FILE)
    report_prompt = render(
        REPORT_PROMPT, plan=plan, modules=quoted_list(modules), tests=quoted_list(tests)
    )
    files = concat(
        array(
            build_file_struct(lit(PLAN_FILE), "plan", null_string, plan),
            build_file_struct(lit(REPORT_FILE), "summary", report_prompt),
        ),
        zip_with(
            modules,
            render_per_step(CODE_PROMPT),
            lambda name, prompt: build_file_struct(name, "code", prompt),
        ),
        zip_with(
            tests,
            render_per_step(TEST_PROMPT),
            lambda name, prompt: build_file_struct(name, "test", prompt),
        ),
    )
    plans = requests.filter(plan.isNotNull()).withColumn(
        "steps", extract_numbered_lines(plan)
    )
    return plans.select("request_id", inline(files))


def run_dev_plan(
    requests: DataFrame, output_dir: str, service: CompletionService = prompt_digest
) -> DataFrame:
    """Generate each plan's modules, tests and summary, and return the ``files`` read back from the release.

    They are published as UTF-8 JSON Lines, partitioned by ``kind``. Generated code is never executed.
    """
    spark = requests.sparkSession
    system_prompt = create_map(
        *[lit(text) for pair in SYSTEM_PROMPTS.items() for text in pair]
    )[col("kind")]
    completed = _complete_prompts(build_plan_files(requests), system_prompt, service)
    files = completed.withColumn("content", coalesce("content", "completion")).drop(
        "completion"
    )
    with new_release(spark, output_dir) as release:
        files.write.partitionBy("kind").json(release.path("files"))
    return (
        spark.read.schema(files.schema)
        .json(release.path("files"))
        .select(*files.columns)
    )


def run_batch_completion(
    requests: DataFrame,
    output_dir: str,
    service: CompletionService = conversation_digest,
) -> DataFrame:
    """Publish ``completions`` for all requests, using ``tool`` as the system message and ``text`` as the user's."""
    completed = complete(
        requests.select("request_id", "tool", "text"), col("tool"), col("text"), service
    )
    with new_release(requests.sparkSession, output_dir) as release:
        return release.write("completions", completed.drop("tool", "text"))


def run_resumable_completion(
    requests: DataFrame,
    output_dir: str,
    service: CompletionService = conversation_digest,
    tries: int = CallPolicy.tries,
    first_wait: float = CallPolicy.first_wait,
    max_calls: int = CallPolicy.max_calls,
    prompts_per_commit: int = CallPolicy.prompts_per_commit,
) -> DataFrame:
    """Publish ``completions`` for all requests, calling a rate-limited service only where none is cached.

    Completions and errors are cached under ``answers`` in ``output_dir``, so use a separate directory per service.
    Each prompt is attempted up to ``tries`` times per run, with exponential backoff from ``first_wait`` seconds and
    at most ``max_calls`` concurrent calls. Null text is treated as empty.
    """
    spark = requests.sparkSession
    policy = CallPolicy(tries, first_wait, max_calls, prompts_per_commit)
    cache = CompletionCache(spark, f"{output_dir}/answers")
    messages = requests.select("request_id", "tool", "text")
    with new_release(spark, output_dir) as release:
        # Write this first to reserve the run number, so that it is not reused if the run crashes.
        release.write_json("policy", vars(policy))
        completed = cache.complete(
            messages,
            col("tool"),
            null_to_empty("text"),
            service,
            release.number,
            policy,
        )
        return release.write("completions", completed.drop("tool", "text"))


def research_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest, prompt and dry-run answer for every search request."""
    return run_research_summary(
        read_requests(spark, data_dir, "search"), new_scratch_path(spark, "research")
    ).drop("error")


def dev_planning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for every dev request, generating a dry-run plan where none was provided."""
    planned = run_dev_planning(
        read_requests(spark, data_dir, "dev"), new_scratch_path(spark, "dev-planning")
    )
    return planned.select("request_id", "status", "plan_text", "n_steps")


def dev_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published files for every dev request, with dry-run contents."""
    requests = read_requests(spark, data_dir, "dev", spread=True)
    return run_dev_plan(requests, new_scratch_path(spark, "dev-plans")).drop("error")


def numbered_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of every plan, renumbered from 1, each with its code generation prompt."""
    lines = read_requests(spark, data_dir, "dev").select(
        "request_id", posexplode(extract_numbered_lines("plan_text"))
    )
    steps = lines.select(
        "request_id", (col("pos") + 1).alias("step_no"), col("col").alias("step_text")
    )
    return steps.withColumn(
        "code_prompt",
        render(CODE_PROMPT, step_no=col("step_no"), step_text=col("step_text")),
    )


def batch_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run completion and a ``failed`` flag for every request, across all tools."""
    completed = run_batch_completion(
        read_table(spark, data_dir, "tool_requests"),
        new_scratch_path(spark, "completions"),
    )
    return completed.select(
        "request_id", "completion", col("error").isNotNull().alias("failed")
    )
