SELECT record_id, age::DOUBLE AS Age, sex_code::DOUBLE AS Sex, pain_code::DOUBLE AS ChestPainType,
    resting_bp::DOUBLE AS RestingBP, cholesterol::DOUBLE AS Cholesterol,
    fasting_bs::DOUBLE AS FastingBS, ecg_code::DOUBLE AS RestingECG, max_hr::DOUBLE AS MaxHR,
    angina_code::DOUBLE AS ExerciseAngina, oldpeak AS Oldpeak, slope_code::DOUBLE AS ST_Slope
FROM scored
