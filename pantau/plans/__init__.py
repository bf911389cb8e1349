"""The school reports and bulk changes, one module per subject area."""
