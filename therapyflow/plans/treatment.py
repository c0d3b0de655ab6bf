"""Plans that derive cohorts, episodes, regimens and lines of therapy from the claim feeds."""

from functools import cached_property

from pyspark.sql import DataFrame

from therapyflow.operators import (
    claims,
    codes,
    cohort,
    episodes,
    indication,
    lines,
    matching,
    products,
    regimens,
)
from therapyflow.operators.frames import union_all
from therapyflow.operators.skew import bloom_filtered_join, repartition_by_keys
from therapyflow.plans.base import Plan
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.by_patient import PatientClaims
from therapyflow.sources.inputs import CODE_LISTS, Inputs


class TreatmentPlan(Plan):
    """Treatment analysis for a single batch, computed directly from the claim feeds.

    Claims are joined only to code lists and are aggregated before being shuffled. Episodes are
    built per patient and product, and only the episodes are repartitioned by patient. That
    partitioning is preserved through to the lines of therapy.
    """

    @cached_property
    def feeds(self) -> DataFrame:
        return claims.union_feeds(
            self.inputs["medical_claims"], self.inputs["pharmacy_claims"]
        )

    @cached_property
    def claims(self) -> DataFrame:
        return claims.get_active_claims(self.feeds, self.inputs.batch)

    @cached_property
    def brands(self) -> DataFrame:
        return codes.get_tumor_brands(self.inputs["analog_ref"])

    @cached_property
    def code_lists(self) -> DataFrame:
        return union_all([self.inputs[name] for name in CODE_LISTS.values()])

    @cached_property
    def brand_catalog(self) -> DataFrame:
        inputs = self.inputs
        code_lists = inputs["ndc_ref"].unionByName(inputs["hcpcs_ref"])
        return codes.brand_catalog(
            code_lists,
            inputs["code_catalog"],
            self.brands,
            inputs["tumor_scope"],
            inputs.batch,
        )

    @cached_property
    def diagnosis_catalog(self) -> DataFrame:
        return codes.diagnosis_catalog(
            self.inputs["icd_ref"],
            self.inputs["code_catalog"],
            self.inputs["tumor_scope"],
        )

    @cached_property
    def evidence_codes(self) -> DataFrame:
        return codes.evidence_codes(self.brand_catalog, self.diagnosis_catalog)

    @cached_property
    def evidence(self) -> DataFrame:
        return cohort.evidence(self.claims, self.evidence_codes)

    @cached_property
    def cohort(self) -> DataFrame:
        return cohort.select_patients(self.evidence)

    @cached_property
    def cohort_claims(self) -> DataFrame:
        return cohort.cohort_claims(self.claims, self.cohort)

    @cached_property
    def wordings(self) -> DataFrame:
        return indication.get_diagnosis_descriptions(
            self.inputs["code_catalog"], self.inputs.batch
        )

    @cached_property
    def diagnosis_labels(self) -> DataFrame:
        return indication.label_diagnoses(
            self.cohort_claims, self.inputs["icd_ref"], self.wordings
        )

    @cached_property
    def primary_diagnoses(self) -> DataFrame:
        return indication.primary_diagnoses(self.inputs["icd_ref"], self.wordings)

    @cached_property
    def patients(self) -> DataFrame:
        return indication.assign_indication(
            self.claims, self.evidence_codes, self.primary_diagnoses, self.rules
        )

    @cached_property
    def supply_reference(self) -> DataFrame:
        dos_ref = self.inputs.get("dos_ref")
        if dos_ref is not None:
            return dos_ref
        return codes.supply_reference(self.inputs["code_catalog"], self.rules)

    @cached_property
    def named_claims(self) -> DataFrame:
        return products.resolve_product_names(
            self.claims, self.inputs["ndc_ref"], self.inputs["hcpcs_ref"]
        )

    @cached_property
    def covered_claims(self) -> DataFrame:
        return products.with_supply_coverage(
            self.named_claims, self.inputs.get("dos_ref"), self.rules
        )

    @cached_property
    def product_claims(self) -> DataFrame:
        return bloom_filtered_join(self.covered_claims, self._tumors(), ["hvid"])

    @cached_property
    def service_days(self) -> DataFrame:
        """Service days for all patients, including those without an indication."""
        days = products.service_days(self.covered_claims.filter("hvid IS NOT NULL"))
        return repartition_by_keys(days, episodes.COURSE_KEY)

    @cached_property
    def episodes(self) -> DataFrame:
        return self._of_indicated(self._episodes_by(self.rules.episode_rule))

    @cached_property
    def merged_episodes(self) -> DataFrame:
        return self._of_indicated(self._episodes_by("merged"))

    @cached_property
    def runs(self) -> DataFrame:
        periods = episodes.build_exposure_periods(
            self._episodes_by(self.rules.episode_rule), self.rules
        )
        return regimens.regimen_runs(
            self._of_indicated(periods), self.inputs["tumor_scope"]
        )

    @cached_property
    def approvals(self) -> DataFrame:
        return matching.approvals(self.inputs["analog_ref"], self.inputs["tumor_scope"])

    @cached_property
    def approved_regimens(self) -> DataFrame:
        return matching.approved_regimens(self.approvals)

    @cached_property
    def matches(self) -> DataFrame:
        return matching.match_regimens(self.runs, self.approvals, self.rules)

    @cached_property
    def lines(self) -> DataFrame:
        return lines.number_lines(self.matches, self.inputs["tumor_scope"])

    @cached_property
    def labelled_runs(self) -> DataFrame:
        return lines.label_runs(self.lines, self.approved_regimens)

    @cached_property
    def patient_lines(self) -> DataFrame:
        return lines.patient_lines(self.lines)

    @cached_property
    def regimen_table(self) -> DataFrame:
        return lines.regimen_table(self.labelled_runs)

    def _tumors(self) -> DataFrame:
        return self.patients.select("hvid", "tumor")

    def _episodes_by(self, rule: str) -> DataFrame:
        build_episodes = (
            episodes.merged_episodes if rule == "merged" else episodes.adjacent_episodes
        )
        return build_episodes(self.service_days)

    def _of_indicated(self, df: DataFrame) -> DataFrame:
        """Filter to patients with an indication, prepend `tumor` and partition by patient."""
        # Use a sort-merge join: both sides scale with the patient count, and downstream steps
        # need this shuffle anyway.
        return df.join(self._tumors().hint("merge"), "hvid").selectExpr(
            "tumor", *df.columns
        )


class CohortClaimsPlan(TreatmentPlan):
    """Treatment analysis over a given `cohort_claims` table, which has each claim once per tumor."""

    @cached_property
    def claims(self) -> DataFrame:
        return self.cohort_claims.withColumnRenamed("tumor_group", "tumor")

    @cached_property
    def patients(self) -> DataFrame:
        return indication.assign_indication_within_cohort(
            self.cohort_claims, self.primary_diagnoses, self.rules
        )

    @cached_property
    def product_claims(self) -> DataFrame:
        return bloom_filtered_join(
            self.covered_claims, self._tumors(), ["hvid", "tumor"]
        )

    @cached_property
    def service_days(self) -> DataFrame:
        """Service days, deduplicated because each tumor's copy of the claims yields the same days."""
        days_with_duplicates = products.service_days(self.covered_claims, "tumor").drop(
            "tumor"
        )
        return repartition_by_keys(days_with_duplicates, episodes.COURSE_KEY).distinct()


class _BucketedPlan(TreatmentPlan):
    """Treatment analysis that preserves the partitioning of claims already bucketed by patient."""

    @cached_property
    def service_days(self) -> DataFrame:
        return products.service_days(self.covered_claims)


def _union_property(name: str) -> cached_property:
    def union_results(plan: "PatientClaimsPlan") -> DataFrame:
        return getattr(plan.bucketed, name).unionByName(getattr(plan.spread, name))

    return cached_property(union_results)


class PatientClaimsPlan(TreatmentPlan):
    """Treatment analysis over claims stored by patient, using the batch they were stored from.

    Non-skewed patients are processed from claims to lines of therapy within the task that reads
    their bucket, without a shuffle. Only skewed patient tokens fall back to `TreatmentPlan`.
    """

    def __init__(
        self,
        inputs: Inputs,
        patient_claims: PatientClaims,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(inputs.using(patient_claims.batch), rules)
        self.bucketed = _BucketedPlan(
            self.inputs, rules, claims=patient_claims.bucketed
        )
        self.spread = TreatmentPlan(self.inputs, rules, claims=patient_claims.spread)

    claims = _union_property("claims")
    cohort = _union_property("cohort")
    patients = _union_property("patients")
    service_days = _union_property("service_days")
    episodes = _union_property("episodes")
    merged_episodes = _union_property("merged_episodes")
    runs = _union_property("runs")
    lines = _union_property("lines")
    patient_lines = _union_property("patient_lines")
