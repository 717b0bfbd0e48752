"""Company and job-posting jobs over CSV-style extracts.

Head-count recordings are deduplicated to one latest recording per company;
job postings are counted per skill through a small lookup, and codes the
lookup cannot resolve are reported rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.joins import broadcast_if_small
from dockflow.operators.relational import global_row_number, latest_per_key
from dockflow.sources.tables import SCHEMAS, read_csv, read_table

# The industry the company ranking is usually run for.
DEFAULT_INDUSTRY = "IT Services and IT Consulting"


def latest_counts(employee_counts: DataFrame) -> DataFrame:
    """One recording per company: latest time, then most employees, then most followers."""
    return latest_per_key(
        employee_counts.select("company_id", "time_recorded", "employee_count", "follower_count"),
        "company_id", ["time_recorded", "employee_count", "follower_count"]).select(
        "company_id", "employee_count", "follower_count", "time_recorded")


def latest_employee_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent head-count recording of every company."""
    return latest_counts(read_table(spark, tables_dir, "employee_counts"))


LATEST_EMPLOYEE_COUNTS_SQL = """
SELECT company_id, employee_count, follower_count, time_recorded FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC,
         employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS rn
  FROM employee_counts) WHERE rn = 1"""


def rank_companies_in_industry(employee_counts: DataFrame, company_industries: DataFrame,
                               industry: str = DEFAULT_INDUSTRY) -> DataFrame:
    """Companies of one industry ranked by their latest head count, largest first.

    The industry is matched exactly.  Ranks are consecutive; ties go to the
    smaller company id and unknown head counts rank last.
    """
    members = (company_industries.where(F.col("industry") == F.lit(industry))
               .select("company_id").distinct())
    latest = latest_per_key(
        employee_counts.select("company_id", "time_recorded", "employee_count"),
        "company_id", ["time_recorded", "employee_count"])
    chosen = latest.join(members, "company_id", "left_semi").select("company_id", "employee_count")
    ranked = global_row_number(
        chosen, [F.col("employee_count").desc_nulls_last(), F.col("company_id").asc()])
    return ranked.select("rank", "company_id", "employee_count")


def top_companies_in_industry_csv(spark: SparkSession, employee_counts_csv: str,
                                  company_industries_csv: str,
                                  industry: str = DEFAULT_INDUSTRY) -> DataFrame:
    """The ranking job over headed CSV extracts whose quoted fields may span lines."""
    counts = read_csv(spark, employee_counts_csv, SCHEMAS["employee_counts"], multiline=True)
    industries = read_csv(spark, company_industries_csv, SCHEMAS["company_industries"],
                          multiline=True)
    return rank_companies_in_industry(counts, industries, industry)


TOP_COMPANIES_IN_INDUSTRY_SQL = """
WITH latest AS (
  SELECT company_id, employee_count FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC,
           employee_count DESC NULLS LAST) AS rn FROM employee_counts) WHERE rn = 1),
chosen AS (
  SELECT * FROM latest WHERE company_id IN (
    SELECT company_id FROM company_industries WHERE industry = 'IT Services and IT Consulting'))
SELECT CAST(row_number() OVER (ORDER BY employee_count DESC NULLS LAST, company_id) AS INTEGER) AS rank,
       company_id, employee_count
FROM chosen"""


def count_jobs_by_skill(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Job-posting skill rows per skill name, largest first.

    The lookup is broadcast after a size check, so the posting rows are never
    shuffled for the join, and the count aggregates partially per task, which
    absorbs very common skills.
    """
    lookup = broadcast_if_small(skills.select("skill_abr", "skill_name"))
    joined = job_skills.join(lookup, "skill_abr")
    return (joined.groupBy("skill_name").agg(F.count("job_id").alias("job_count"))
            .orderBy(F.col("job_count").desc(), F.col("skill_name").asc()))


def job_count_by_skill_csv(spark: SparkSession, job_skills_csv: str, skills_csv: str) -> DataFrame:
    """The skill count over headed CSV extracts."""
    return count_jobs_by_skill(read_csv(spark, job_skills_csv, SCHEMAS["job_skills"]),
                               read_csv(spark, skills_csv, SCHEMAS["skills"], multiline=True))


JOB_COUNT_BY_SKILL_SQL = """
SELECT s.skill_name, count(j.job_id) AS job_count
FROM job_skills j JOIN skills s ON j.skill_abr = s.skill_abr
GROUP BY s.skill_name ORDER BY job_count DESC, s.skill_name"""


def unmapped_skills(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Skill codes used by postings that the lookup cannot resolve; null is one code."""
    lookup = broadcast_if_small(skills.select("skill_abr").distinct())
    missing = job_skills.join(lookup, "skill_abr", "left_anti")
    return missing.groupBy("skill_abr").agg(
        F.count(F.lit(1)).alias("job_rows"), F.countDistinct("job_id").alias("jobs"))


def unmapped_skill_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in postings with no exactly equal code in the skill lookup."""
    return unmapped_skills(read_table(spark, tables_dir, "job_skills"),
                           read_table(spark, tables_dir, "skills"))


UNMAPPED_SKILL_CODES_SQL = """
SELECT skill_abr, count(*) AS job_rows, count(DISTINCT job_id) AS jobs
FROM job_skills j
WHERE NOT EXISTS (SELECT 1 FROM skills s WHERE s.skill_abr = j.skill_abr)
GROUP BY skill_abr"""
