"""Whether members stay, and which accounts the retention policy will remove soon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatkeep.functions.timewin import DAY_MS, ago, from_ms
from chatkeep.plans.activity import user_last_activity


def member_retention(users: DataFrame, posts: DataFrame, as_of: int, opened: int) -> DataFrame:
    """For each month of joining: how many of its users wrote in that month and in each later one.

    Months are calendar months in UTC that ended by ``as_of``. A cohort is all
    users who joined in one month, none before ``opened``. A row stands for a
    cohort and a month, also where nobody wrote; ``month_no`` counts from 0, the
    month of joining. Tombstoned posts count.
    """
    def month(ms: str) -> Column:
        return F.trunc(F.timestamp_millis(ms), "month")

    this_month = F.lit(from_ms(as_of).date().replace(day=1))
    joined = users.where(F.col("createat") >= opened).select(F.col("id").alias("userid"), month("createat").alias("joined"))
    joined = joined.where(F.col("joined") < this_month)
    cohorts = joined.groupBy("joined").agg(F.count("*").alias("members"))
    months = F.explode(F.sequence("joined", F.add_months(this_month, -1), F.expr("interval 1 month")))
    frame = cohorts.select("joined", "members", months.alias("month"))
    wrote = posts.where((F.col("createat") >= opened - 31 * DAY_MS) & (F.col("createat") < as_of)).select("userid", month("createat").alias("month")).distinct()
    active = wrote.join(joined, "userid").where(F.col("month") >= F.col("joined")).groupBy("joined", "month").agg(F.count("*").alias("active"))
    number = F.months_between("month", "joined").cast("int").alias("month_no")
    return frame.join(active, ["joined", "month"], "left").select("joined", number, "members", F.coalesce("active", F.lit(0)).alias("active"))


def removal_notices(users: DataFrame, userstatus: DataFrame, sessions: DataFrame, posts: DataFrame, as_of: int, days: int = 30) -> DataFrame:
    """Accounts that a daily run of the policy removes from ``as_of`` to ``days`` later, if nothing changes.

    Returns userid, username, email, due (the day of the first run that
    removes the account), rule (the first of the three that does so then) and
    posts, the number of posts that the account has written.
    """
    runs = [as_of + n * DAY_MS for n in range(days + 1)]

    def first_run(limits: list[int], value: Column) -> Column:
        """Number of the first run whose limit lies above ``value``: limits never fall, so it is how many don't."""
        return F.size(F.filter(F.lit(limits), lambda limit: limit <= value))

    month_ago = [ago(t, days=31) for t in runs]
    written = posts.groupBy("userid").agg(F.count("*").alias("posts"), F.max("createat").alias("last_post"))
    found = users.withColumnRenamed("id", "userid").join(user_last_activity(users, userstatus, sessions), "userid", "left").join(written, "userid", "left")
    active = F.col("lastactivity") - F.pmod("lastactivity", F.lit(1000))
    quiet = F.greatest(first_run(month_ago, F.col("updateat")), F.coalesce(first_run(month_ago, F.col("last_post") - 1), F.lit(0)))
    removals = {
        "purge_unverified_users": F.when(~F.col("emailverified") & F.col("updateat").isNotNull(), quiet),
        "purge_idle_guests": F.when(F.col("roles").contains("system_guest") & active.isNotNull(), first_run([ago(t, days=91) for t in runs], active)),
        "purge_dormant_users": F.when(active.isNotNull(), first_run([ago(t, months=48) for t in runs], active)),
    }
    first = F.array_min(F.array_compact(F.array(*(
        F.when(run <= days, F.struct(run.alias("run"), F.lit(k).alias("k"), F.lit(rule).alias("rule"))) for k, (rule, run) in enumerate(removals.items())
    ))))
    due = F.date_add(F.lit(from_ms(as_of).date()), F.col("first.run")).alias("due")
    found = found.withColumn("first", first).where("first is not null")
    return found.select("userid", "username", "email", due, "first.rule", F.coalesce("posts", F.lit(0)).alias("posts"))
