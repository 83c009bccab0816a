"""Default cohorts and genomic regions for the plans. Coordinates are on build 37."""

from genoframe.operators.regions import Locus, Region

# The reference panel, the study cohort, and a cohort that lists only carriers.
PANEL, STUDY, CLINIC = COHORTS = ("atlas", "study", "clinic")

# The Klotho SNP rs9536314, the BRCA1 gene, and the SNP associated with coriander tasting soapy.
KLOTHO_SNP = Region("13", 33_628_137, 33_628_138)
BRCA1 = Region("17", 41_196_311, 41_277_499)
CORIANDER_SNP = Locus("11", 6_889_648)

# The shortest chromosome, and a one-megabase region for tumor-normal comparisons.
REPORT_CONTIG = "21"
DIFF_REGION = Region("1", 100_000_000, 101_000_000)

# Minimum allele frequency for a variant to count as common.
COMMON_FREQUENCY = 0.05
