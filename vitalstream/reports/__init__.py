"""Reports on alerts and vitals for clinicians and fleet operators."""
