"""Query plans: cleaning, reports, insights, publishing and legacy loads, as DataFrame functions."""
