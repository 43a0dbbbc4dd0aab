"""Trading rules, reports and batch jobs over stored market events."""
