"""Jobs and reports for each subject area, composed from the operators."""
