"""Models for imputing missing catalogue and timetable data, trained and applied with Spark."""
